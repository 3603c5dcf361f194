"""Player statistics and scoreboards, updated incrementally from the delivery feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by

from starmart.functions.cricket import SCORE_COLUMNS, is_legal, is_wicket, total_runs
from starmart.functions.keys import DEFAULT_SEASON
from starmart.functions.numbers import sum_columns
from starmart.maintenance.balls import merge_balls
from starmart.operators.joins import BulkLookup
from starmart.operators.mapping import Schema
from starmart.plans import dimensions, facts, star_tables
from starmart.sources import feed
from starmart.storage.batch_tables import KeyedTable
from starmart.storage.scratch import materialize, resolve_output_folder
from starmart.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    write_stream_to_table,
)

LIVE_PLAYER_STATS: Schema = {
    "match_number": "bigint",
    "kept_apart": "boolean",
    "match_id": "string",
    "player_name": "string",
    **star_tables.PERFORMANCE,
}

SCOREBOARD: Schema = {
    "match_id": "bigint",
    "innings": "bigint",
    "runs": "bigint",
    "wickets": "bigint",
    "legal_balls": "bigint",
    "first_delivery_id": "bigint",
    "last_delivery_id": "bigint",
    "striker": "string",
    "bowler": "string",
}

_INNINGS_KEYS = ["match_id", "innings"]


def incremental_player_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update ``live_player_stats`` to match the batch fact table, with names instead of IDs.

    Streaming state holds the aggregates, keyed by the feed's match number. Match keys, roles and
    rates are computed only for the rows that a batch changed. Match records and standings are
    assumed not to change between runs.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/live_player_stats"
    key_columns = ["match_number", "player_name", "kept_apart"]
    table = KeyedTable(spark, path, LIVE_PLAYER_STATS, key_columns)
    matches_df = feed.matches(spark, data_dir)
    points_df = feed.points(spark, data_dir)
    match_key_lookup = dimensions.build_match_key_lookup(matches_df, points_df, season)
    deliveries_df = read_table_stream(
        spark, data_dir, "raw_deliveries", files_per_batch
    ).withColumns(
        {name: col(name).try_cast("int") for name in ("runs_off_bat", "extras")}
    )

    def enrich_stats(stats_df: DataFrame, batch_name: str) -> DataFrame:
        # Evaluating the batch updates the state store, so materialize it to evaluate it only once.
        return facts.with_role_and_rates(
            dimensions.rekey_matches(materialize(stats_df), match_key_lookup)
        )

    write_stream_to_table(
        table, facts.aggregate_player_match_stats(deliveries_df), enrich_stats
    )
    return table.read().drop("match_number", "kept_apart")


def _compute_scoreboard(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate the current versions of deliveries into one scoreboard row per innings."""
    matchups_df = deliveries_df.groupBy(*_INNINGS_KEYS, "striker", "bowler").agg(
        F.sum(total_runs()).alias("runs"),
        count_if(is_wicket()).alias("wickets"),
        count_if(is_legal()).alias("legal_balls"),
        F.min("delivery_id").alias("first_id"),
        F.max("delivery_id").alias("last_id"),
    )
    return matchups_df.groupBy(*_INNINGS_KEYS).agg(
        *sum_columns("runs", "wickets", "legal_balls"),
        F.min("first_id").alias("first_delivery_id"),
        F.max("last_id").alias("last_delivery_id"),
        max_by("striker", "last_id").alias("striker"),
        max_by("bowler", "last_id").alias("bowler"),
    )


def _recompute_affected_innings(
    scoreboard_table: KeyedTable,
    deliveries_table: KeyedTable,
    batch_df: DataFrame,
    batch_name: str,
) -> DataFrame:
    """Upsert a batch into the current deliveries and recompute the scores of affected innings.

    An innings is affected if any version of an incoming delivery belongs to it, so the set is the
    same whether or not an earlier attempt already merged the batch. An innings with no remaining
    deliveries gets a row of nulls.
    """
    ids_df = batch_df.select("delivery_id")
    history_df = deliveries_table.read_versions_around(ids_df).join(
        ids_df.distinct(), "delivery_id", "left_semi"
    )
    innings_keys_df = batch_df.select(*_INNINGS_KEYS).union(
        history_df.select(*_INNINGS_KEYS)
    )
    affected_innings = BulkLookup(innings_keys_df.dropna().distinct(), _INNINGS_KEYS)
    merge_balls(deliveries_table, batch_name, batch_df)

    # Every delivery in these innings is either within the scoreboard's ID range or in this batch.
    id_ranges_df = scoreboard_table.read_keys(affected_innings.table).select(
        "first_delivery_id", "last_delivery_id"
    )
    candidates_df = deliveries_table.read_between(
        id_ranges_df.union(ids_df.select("delivery_id", "delivery_id"))
    )
    return affected_innings.table.join(
        _compute_scoreboard(affected_innings.attach(candidates_df, "inner")),
        _INNINGS_KEYS,
        "left",
    )


def stream_live_scoreboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the score and the latest striker and bowler of every innings in ``scoreboard``.

    A correction fully retracts the previous version of its delivery, however late it arrives and
    even if it changes the match or innings. To support this, the current version of each delivery
    is stored in ``scoreboard_balls``.
    """
    folder = resolve_output_folder(spark, output_dir)
    columns = (*_INNINGS_KEYS, "striker", "bowler", *SCORE_COLUMNS)
    deliveries_table = feed.current_ball_table(
        spark, f"{folder}/scoreboard_balls", *columns
    )
    scoreboard_table = KeyedTable(
        spark, f"{folder}/scoreboard", SCOREBOARD, _INNINGS_KEYS
    )
    stream_df = read_table_stream(spark, data_dir, "raw_deliveries", files_per_batch)
    write_stream_to_table(
        scoreboard_table,
        stream_df.select("delivery_id", *columns, "received_at"),
        lambda batch_df, batch_name: _recompute_affected_innings(
            scoreboard_table, deliveries_table, batch_df, batch_name
        ),
    )
    return (
        scoreboard_table.read()
        .filter(col("last_delivery_id").isNotNull())
        .drop("first_delivery_id")
    )
