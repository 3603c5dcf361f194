"""Helpers for declaring schemas and conforming DataFrames to them."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Ordered mapping of column names to SQL types.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(
    df: DataFrame, schema: Schema, source_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, rename and cast columns to match ``schema``.

    ``source_columns`` maps output names to input names for renamed columns. Columns outside the
    schema are dropped, and values that cannot be cast become null.
    """
    source_columns = source_columns or {}
    return df.selectExpr(
        *[
            f"try_cast(`{source_columns.get(name, name)}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        ]
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*columns).filter("false")


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job's result summary."""
    return conform_to_schema(spark.createDataFrame(pa.Table.from_pylist(rows)), schema)
