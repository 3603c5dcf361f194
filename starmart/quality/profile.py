"""Column profiling with exact statistics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from starmart.functions.numbers import sum_if
from starmart.sources import feed
from starmart.sources.inputs import INPUT_TABLES
from starmart.storage.scratch import store

_NUMERIC_TYPES = ("int", "bigint", "float", "double")


def _value_counts(df: DataFrame, data_type: str) -> DataFrame:
    """Return (position, value, count) for each distinct value in each column of ``data_type``."""
    stack_args = [
        f"{i}, `{name}`"
        for i, (name, dtype) in enumerate(df.dtypes)
        if dtype == data_type
    ]
    stacked = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, value)"
    )
    return stacked.groupBy("position", "value").count()


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, empty and distinct counts, maximum length and numeric range for each column.

    Each column is scanned once, and partial aggregation shuffles each distinct value only once per
    task. All statistics are derived from the resulting value counts.
    """
    value_stats = [
        _value_counts(df, data_type).selectExpr(
            "position",
            "count",
            "value IS NULL AS is_null",
            f"int({'length(value)' if data_type == 'string' else 'NULL'}) AS length",
            f"double({'value' if data_type in _NUMERIC_TYPES else 'NULL'}) AS number",
        )
        for data_type in sorted({data_type for _, data_type in df.dtypes})
    ]
    # Add a zero-count null per column so that an empty table still yields one row per column.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id)", "0L", "true", "NULL", "NULL"
    )
    column_name = lit(df.columns)[col("position")]
    return (
        reduce(DataFrame.union, [*value_stats, placeholders])
        .groupBy(column_name.alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(col("is_null"), "count").alias("null_count"),
            sum_if(col("length") == 0, "count").alias("empty_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            F.max("length").alias("max_length"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def dq_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the four raw inputs, and store the result as ``column_profile``.

    Comparing profiles between loads reveals columns that have become empty or gone out of range.
    """
    profiles = [
        profile_columns(feed.read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in INPUT_TABLES
    ]
    return store(reduce(DataFrame.union, profiles), output_dir, "column_profile")
