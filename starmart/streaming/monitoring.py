"""Monitor delivery feed activity per venue and match, based on when rows were received."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from starmart.functions.cricket import total_runs
from starmart.operators.mapping import Schema
from starmart.storage.batch_tables import KeyedTable
from starmart.storage.scratch import resolve_output_folder
from starmart.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    write_stream_to_table,
)

VENUE_ACTIVITY: Schema = {
    "window_start": "timestamp_ntz",
    "venue": "string",
    "row_count": "bigint",
    "runs": "bigint",
    "keyless_rows": "bigint",
}

FEED_SESSIONS: Schema = {
    "match_id": "bigint",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    "row_count": "bigint",
    "runs": "bigint",
}


def stream_venue_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate rows and runs per venue and sliding window into ``venue_activity``.

    Windows are 60 minutes long and start every 30 minutes. ``keyless_rows`` counts rows with a null
    match, striker or bowler, which indicate data entry problems by the scorer.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/venue_activity"
    table = KeyedTable(spark, path, VENUE_ACTIVITY, ["window_start", "venue"])
    has_null_key = (
        col("match_id").isNull() | col("striker").isNull() | col("bowler").isNull()
    )
    activity_df = (
        read_table_stream(spark, data_dir, "raw_deliveries", files_per_batch)
        .groupBy(window("received_at", "60 minutes", "30 minutes"), "venue")
        .agg(
            count("*").alias("row_count"),
            F.sum(total_runs()).alias("runs"),
            count_if(has_null_key).alias("keyless_rows"),
        )
    )
    write_stream_to_table(
        table, activity_df.withColumn("window_start", col("window.start"))
    )
    return table.read()


def _merge_sessions(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each match's intervals into sessions if they overlap or are at most ``gap`` apart."""
    match_window = Window.partitionBy("match_id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_silence", col("first_at") > max_previous_end + lit(gap)
        )
        .withColumn("session", count_if("after_silence").over(match_window))
        .groupBy("match_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("runs").alias("runs"),
        )
    )


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 15,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each match's feed into ``feed_sessions``, splitting at gaps over ``gap_minutes``.

    Session boundaries reveal innings breaks, stoppages and late uploads. A late row can bridge two
    stored sessions, so each batch is merged with the existing sessions of its matches. Rows are
    pre-aggregated into tumbling windows of the gap's length, which cannot span a session boundary.
    This bounds the size of a match's window partition by its duration rather than its row count.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/feed_sessions"
    table = KeyedTable(spark, path, FEED_SESSIONS, ["match_id"])

    def sessionize_batch(batch_df: DataFrame, batch_name: str) -> DataFrame:
        windowed_df = batch_df.groupBy(
            "match_id", window("received_at", f"{gap_minutes} minutes")
        ).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("row_count"),
            F.sum("runs").alias("runs"),
        )
        intervals_df = windowed_df.drop("window").unionByName(table.read_keys(batch_df))
        return _merge_sessions(intervals_df, timedelta(minutes=gap_minutes))

    stream_df = (
        read_table_stream(spark, data_dir, "raw_deliveries", files_per_batch)
        .filter(col("match_id").isNotNull())
        .select("match_id", "received_at", total_runs().alias("runs"))
    )
    write_stream_to_table(table, stream_df, sessionize_batch)
    return table.read()
