"""Register Parquet folders as external tables in the session catalog."""

from pyspark.sql import SparkSession

from starmart.operators.mapping import Schema, to_ddl
from starmart.storage import files


def quote_table_name(database: str, *table: str) -> str:
    """Return a quoted database or table identifier. ``database`` may be ``catalog.database``."""
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in (*database.split("."), *table)
    )


def register_table(
    spark: SparkSession, database: str, table: str, schema: Schema, path: str
) -> None:
    """Create or replace an external table. Dropping it later does not delete the data files."""
    name = quote_table_name(database, table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    sql_args = {"location": files.qualify_path(spark, path)}
    spark.sql(
        f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet LOCATION :location",
        sql_args,
    )
