"""Streaming jobs that publish feed records to downstream consumers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, unix_date, when

from starmart.functions.cricket import is_wicket
from starmart.functions.text import is_non_empty
from starmart.operators.id_sets import IdSet
from starmart.operators.joins import salted_join
from starmart.operators.mapping import Schema
from starmart.sources.schemas import RAW_DELIVERIES
from starmart.storage.batch_tables import AppendTable
from starmart.storage.scratch import resolve_output_folder
from starmart.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    write_stream_to_table,
)

DISTINCT_DELIVERIES: Schema = {
    name: data_type
    for name, data_type in RAW_DELIVERIES.items()
    if name != "received_at"
}

WICKET_RESULTS: Schema = {
    "delivery_id": "bigint",
    "ball_received_at": "timestamp_ntz",
    "match_id": "bigint",
    "bowler": "string",
    "player_dismissed": "string",
    "line_no": "bigint",
    "winner": "string",
    "for_winner": "boolean",
}

# Each row is either a wicket or a match record; only match records have a ``line_no``.
_WICKET_AND_MATCH_EVENTS: Schema = {
    "match_id": "bigint",
    "received_at": "timestamp_ntz",
    "batch": "string",
    "delivery_id": "bigint",
    "bowler": "string",
    "player_dismissed": "string",
    "bowling_team": "string",
    "salt": "int",
    "line_no": "bigint",
    "winner": "string",
}

_JOIN_WINDOW_DAYS = 2


def stream_delivery_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Append deliveries to ``distinct_deliveries``, dropping duplicates but keeping corrections.

    Duplicates can arrive arbitrarily late, so streaming state would need a second copy of the whole
    table. Instead, each batch is deduplicated against the table itself: first by ID, then by all
    columns only where an ID is repeated.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/distinct_deliveries"
    table = AppendTable(
        spark, path, DISTINCT_DELIVERIES, cluster_by="delivery_id", rebalance=True
    )

    def deduplicate_batch(batch_df: DataFrame, batch_name: str) -> DataFrame:
        duplicate_ids = IdSet.repeated(
            batch_df, "delivery_id", table.read_around(batch_df)
        )
        possible_duplicates_df, unique_df = duplicate_ids.split(batch_df)
        return unique_df.union(
            possible_duplicates_df.subtract(table.read_ids(duplicate_ids))
        )

    stream_df = read_table_stream(spark, data_dir, "raw_deliveries", files_per_batch)
    write_stream_to_table(
        table, stream_df.select(*DISTINCT_DELIVERIES), deduplicate_batch
    )
    return table.read()


def _time_bucket(timestamp: Column) -> Column:
    """Return a time bucket index, with buckets sized so that a join window spans at most two."""
    return floor(unix_date(timestamp.cast("date")) / (2 * _JOIN_WINDOW_DAYS))


def _find_new_wicket_match_pairs(events_df: DataFrame, is_new: Column) -> DataFrame:
    """Join wickets to their match records within the join window, where either side is new."""
    received_at = col("received_at")
    tolerance = lit(timedelta(days=_JOIN_WINDOW_DAYS))
    wickets_df = (
        events_df.filter("line_no IS NULL")
        .drop("line_no", "winner")
        .withColumns({"period": _time_bucket(received_at), "is_new_wicket": is_new})
        .withColumnRenamed("received_at", "ball_received_at")
    )
    time_buckets = sequence(
        _time_bucket(received_at - tolerance), _time_bucket(received_at + tolerance)
    )
    wicket_flags_to_join = when(is_new, lit([True, False])).otherwise(lit([True]))
    join_keys = ["match_id", "period", "is_new_wicket"]
    matches_df = (
        events_df.filter("line_no IS NOT NULL")
        .withColumn("period", explode(time_buckets))
        .withColumn("is_new_wicket", explode(wicket_flags_to_join))
        .select(*join_keys, "received_at", "line_no", "winner")
    )
    in_join_window = col("ball_received_at").between(
        received_at - tolerance, received_at + tolerance
    )
    bowling_team_won = is_non_empty("winner") & col("winner").eqNullSafe(
        col("bowling_team")
    )
    joined_df = salted_join(wickets_df, matches_df, join_keys, col("salt"))
    return joined_df.filter(in_join_window).withColumn("for_winner", bowling_team_won)


def stream_wicket_result_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Join wickets to match records received within 48 hours and append to ``wicket_results``.

    Either side can arrive arbitrarily late, so both are buffered in ``wickets_and_lines``. Unlike
    streaming state, whose keys cannot change, a table lets each batch read only the key ranges of
    its own matches and spread a skewed match across as many tasks as needed.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = AppendTable(
        spark, f"{folder}/wicket_results", WICKET_RESULTS, "delivery_id"
    )
    buffer_table = AppendTable(
        spark, f"{folder}/wickets_and_lines", _WICKET_AND_MATCH_EVENTS, "match_id"
    )

    def buffer_and_join(batch_df: DataFrame, batch_name: str) -> DataFrame:
        buffer_table.commit(batch_name, batch_df.withColumn("batch", lit(batch_name)))
        return _find_new_wicket_match_pairs(
            buffer_table.read_around(buffer_table.read_batch(batch_name)),
            col("batch") == batch_name,
        )

    deliveries_df = read_table_stream(
        spark, data_dir, "raw_deliveries", files_per_batch
    )
    wickets_df = deliveries_df.filter(is_wicket()).select(
        *(name for name in _WICKET_AND_MATCH_EVENTS if name in RAW_DELIVERIES),
        F.hash("_metadata.file_name", "_metadata.row_index").alias("salt"),
    )
    matches_df = read_table_stream(
        spark, data_dir, "raw_matches", files_per_batch
    ).select(col("match_number").alias("match_id"), "received_at", "line_no", "winner")
    events_df = wickets_df.unionByName(matches_df, allowMissingColumns=True).filter(
        "match_id IS NOT NULL"
    )
    write_stream_to_table(table, events_df, buffer_and_join)
    return table.read()
