"""Incremental updates to ball tables for scorer corrections and late-arriving match records."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, max_by, struct, when

from starmart.functions.keys import DEFAULT_SEASON, UNKNOWN_MATCH_PREFIX, key_or_unknown
from starmart.operators.id_sets import IdSet
from starmart.operators.joins import BulkLookup
from starmart.operators.mapping import Schema
from starmart.plans import dimensions, star_tables
from starmart.sources import feed
from starmart.sources.loads import split_by_received_at, iter_yearly_loads
from starmart.storage.batch_tables import NEW_KEY, KeyedTable
from starmart.storage.scratch import resolve_output_folder

KEYED_BALLS_SCHEMA: Schema = {"match_number": "bigint", **star_tables.DELIVERIES}

_REPORTED_COLUMNS = (
    "match_id",
    "innings",
    "ball",
    "striker",
    "non_striker",
    "bowler",
    "runs_off_bat",
    "extras",
    "wicket_type",
    "player_dismissed",
)


def merge_balls(table: KeyedTable, batch_id: str, batch_df: DataFrame) -> None:
    """Upsert feed rows into a ``current_ball_table``, keeping the latest version of each delivery.

    Versions are ordered only by ``received_at``, so the merge is idempotent and batches may be
    applied in any order.
    """
    if table.has(batch_id):
        return
    incoming_df = batch_df.withColumn("first_received_at", col("received_at")).select(
        *table.schema
    )
    read_existing = None if table.is_new() else table.read_versions_around
    duplicate_ids = IdSet.repeated(incoming_df, "delivery_id", read_existing)
    duplicates_df, inserts_df = duplicate_ids.split(
        incoming_df.withColumn(NEW_KEY, lit(True))
    )
    versions_df = duplicates_df.unionByName(
        table.read_ids(duplicate_ids).withColumn(NEW_KEY, lit(False))
    )
    value_cols = [
        name
        for name in table.schema
        if name not in ("delivery_id", "first_received_at")
    ]
    merged_df = versions_df.groupBy("delivery_id").agg(
        max_by(struct(*value_cols), "received_at").alias("latest"),
        F.min("first_received_at").alias("first_received_at"),
        bool_and(NEW_KEY).alias(NEW_KEY),
    )
    table.commit(
        batch_id,
        inserts_df.unionByName(merged_df.select("*", "latest.*").drop("latest")),
    )


def delivery_corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_balls`` (one row per ball), batched by arrival year.

    A correction replaces the entire stored row, while ``first_received_at`` keeps the ball's
    earliest arrival time. Subsequent runs process only new files. If ``output_dir`` is the data
    directory, reports read this table instead of deduplicating the feed again.
    """
    table = feed.current_ball_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_balls"
    )
    for load_id, load_df in feed.get_ledger(
        table, data_dir, "raw_deliveries"
    ).open_loads():
        for year, year_df in iter_yearly_loads(load_df):
            merge_balls(table, f"{year}-{load_id}", year_df)
    return table.read().select(
        "delivery_id", *_REPORTED_COLUMNS, "received_at", "first_received_at"
    )


def _count_stored_keys(balls_df: DataFrame, key_alias: str) -> DataFrame:
    return balls_df.groupBy("match_number", col("match_id").alias(key_alias)).count()


def repair_match_keys(table: KeyedTable, key_lookup: BulkLookup) -> None:
    """Rewrite balls only for matches whose stored key differs from the key in ``key_lookup``.

    Stale keys are detected from the table's current state, so the repair is safe to rerun.
    """
    comparison_df = _count_stored_keys(table.read(), "stored_key").join(
        key_lookup.table, "match_number"
    )
    stale_df = comparison_df.filter("match_key != stored_key").select(
        "match_number", "match_key"
    )
    new_keys = BulkLookup(
        stale_df.distinct(), ["match_number"], expr("count(*) AS matches")
    )
    if new_keys.measured["matches"]:
        balls_df = new_keys.attach(table.read_around(new_keys.table), "inner")
        table.commit(
            f"repair-{uuid.uuid4().hex}",
            balls_df.withColumn("match_id", col("match_key")),
        )


def late_match_rekey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Load balls as of a cutoff, then repair their match keys from late-arriving match records.

    Writes to ``keyed_balls`` and returns each match's old and new key. The outcome is ``resolved``
    if the match's first record arrived late, ``rekeyed`` if an amendment changed its key,
    ``orphan`` if it still has no match record, and ``kept`` otherwise. Subsequent runs add balls
    from new files and repair keys using any match records received since.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/keyed_balls"
    table = KeyedTable(spark, path, KEYED_BALLS_SCHEMA, ["match_number"])
    matches_df = feed.matches(spark, data_dir)
    points_df = feed.points(spark, data_dir)
    initial_matches_df, _ = split_by_received_at(matches_df, cutoff)
    initial_keys = dimensions.build_match_key_lookup(
        initial_matches_df, points_df, season
    )
    for load_id, load_df in feed.get_ledger(
        table, data_dir, "raw_deliveries"
    ).open_loads():
        initial_balls_df, _ = split_by_received_at(
            dimensions.clean_deliveries(load_df), cutoff
        )
        keyed_df = dimensions.rekey_matches(initial_balls_df, initial_keys)
        table.commit(f"first-{load_id}", keyed_df.withColumn(NEW_KEY, lit(True)))
    repair_match_keys(
        table, dimensions.build_match_key_lookup(matches_df, points_df, season)
    )

    new_keys_df = _count_stored_keys(table.read(), "new_key").filter(
        "match_number IS NOT NULL"
    )
    comparison_df = new_keys_df.join(initial_keys.table, "match_number", "left").select(
        col("match_number").alias("match_id"),
        key_or_unknown("match_key", "match_number").alias("old_key"),
        "new_key",
        col("count").alias("ball_rows"),
    )
    outcome = (
        when(col("new_key").startswith(UNKNOWN_MATCH_PREFIX), "orphan")
        .when(col("old_key").startswith(UNKNOWN_MATCH_PREFIX), "resolved")
        .when(col("old_key") != col("new_key"), "rekeyed")
        .otherwise("kept")
    )
    return comparison_df.withColumn("outcome", outcome)
