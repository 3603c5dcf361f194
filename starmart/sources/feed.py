"""Readers for raw tables, each stored at ``<data_dir>/<table>.parquet`` as a file or directory.

Raw tables hold every row as received. A delivery may have duplicates and corrections, and a match
may have multiple rows. The ``current_*`` readers deduplicate to the latest version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.cricket import has_distinct_teams, is_decided
from starmart.operators.mapping import to_ddl
from starmart.operators.versions import get_latest_per_id, get_latest_per_key
from starmart.sources.schemas import RAW_DELIVERIES, RAW_TABLES
from starmart.storage import files
from starmart.storage.batch_tables import AppendTable, KeyedTable
from starmart.storage.ledger import Ledger


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the raw table exists in ``data_dir``."""
    return files.exists(spark, table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(RAW_TABLES[table])).parquet(
        table_path(data_dir, table)
    )


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw delivery feed."""
    return read_table(spark, data_dir, "raw_deliveries")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw match records."""
    return read_table(spark, data_dir, "raw_matches")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw published standings."""
    return read_table(spark, data_dir, "raw_points")


def stadiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw stadium list."""
    return read_table(spark, data_dir, "raw_stadiums")


def upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of files uploaded to the landing area, including their text content."""
    return read_table(spark, data_dir, "upload_files")


def fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fixtures for the upcoming season."""
    return read_table(spark, data_dir, "raw_fixtures")


def get_ledger(target: AppendTable, data_dir: str, table: str) -> Ledger:
    """Return the ledger, stored under ``target``, of the raw table's files it has ingested."""
    source_path = table_path(data_dir, table)
    return Ledger(target.spark, source_path, RAW_TABLES[table], f"{target.path}/_loads")


def current_ball_table(spark: SparkSession, path: str, *columns: str) -> KeyedTable:
    """Return a table keyed by delivery, with ``columns`` (default: all) and arrival timestamps."""
    column_names = ("delivery_id", *(columns or RAW_DELIVERIES), "received_at")
    schema = {name: RAW_DELIVERIES[name] for name in column_names}
    schema["first_received_at"] = schema["received_at"]
    return KeyedTable(spark, path, schema, ["delivery_id"], rebalance=True)


def current_balls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``delivery_id`` and the given columns for the latest version of each delivery.

    Reads the ``current_balls`` table in ``data_dir`` if it has ingested every feed file. Otherwise
    the raw feed is deduplicated on read, so callers that reuse the result should materialize it.
    """
    current_table = current_ball_table(spark, f"{data_dir}/current_balls", *columns)
    if get_ledger(current_table, data_dir, "raw_deliveries").is_up_to_date():
        return current_table.read().select("delivery_id", *columns)
    return get_latest_per_id(
        deliveries(spark, data_dir), "delivery_id", "received_at", columns
    )


def read_innings_balls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return current deliveries with non-null ``match_id`` and ``innings``, including both columns."""
    balls = current_balls(spark, data_dir, "match_id", "innings", *columns)
    return balls.filter(col("match_id").isNotNull() & col("innings").isNotNull())


def current_matches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return each non-null ``match_number`` with ``columns`` from its last row by ``line_no``."""
    numbered_matches = matches(spark, data_dir).filter(col("match_number").isNotNull())
    return get_latest_per_key(numbered_matches, ["match_number"], "line_no", columns)


def read_decided_matches(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return current matches where ``team1`` and ``team2`` differ and one is the ``winner``."""
    latest_matches = current_matches(
        spark, data_dir, "team1", "team2", "winner", *columns
    )
    return latest_matches.filter(has_distinct_teams() & is_decided())
