"""Incremental upserts into the match dimension, which has one row per match."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from starmart.functions.keys import DEFAULT_SEASON
from starmart.operators.mapping import Schema
from starmart.operators.versions import get_latest_per_key
from starmart.plans import dimensions
from starmart.plans.jobs import read_venue_entries
from starmart.sources import feed
from starmart.sources.loads import split_by_received_at
from starmart.storage.batch_tables import NEW_KEY, KeyedTable
from starmart.storage.scratch import materialize, resolve_output_folder

_ATTRIBUTE_COLUMNS = ("match_id", "venue_id", "team1", "team2", "winner")
CURRENT_MATCHES_SCHEMA: Schema = {
    "match_number": "bigint",
    "line_no": "bigint",
    **dict.fromkeys(_ATTRIBUTE_COLUMNS, "string"),
}


def last_lines(
    lines: DataFrame, points: DataFrame, venues: DataFrame, season: str
) -> DataFrame:
    """Return the latest line for each non-null match number, with its match and venue IDs."""
    valid_lines = lines.filter(col("match_number").isNotNull())
    columns = ["line_no", "venue", "team1", "team2", "winner"]
    latest = get_latest_per_key(valid_lines, ["match_number"], "line_no", columns)
    enriched = dimensions.with_venue_id(
        dimensions.with_match_key(latest, points, season), venues
    )
    return enriched.withColumnRenamed("match_key", "match_id").select(
        *CURRENT_MATCHES_SCHEMA
    )


def merge_matches(table: KeyedTable, batch_id: str, matches: DataFrame) -> None:
    """Upsert ``last_lines`` rows that are new or have a higher ``line_no`` than the stored row."""
    incoming = materialize(matches)
    existing = table.read_around(incoming).selectExpr(
        "match_number", "line_no AS stored_line_no"
    )
    joined = incoming.join(existing, "match_number", "left")
    flagged = joined.withColumn(NEW_KEY, col("stored_line_no").isNull())
    table.commit(batch_id, flagged.filter(f"{NEW_KEY} OR line_no > stored_line_no"))


def match_dim_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Load ``current_matches`` as of ``cutoff``, then upsert the lines received later.

    ``change`` marks each match as ``inserted``, ``updated`` (an attribute changed) or
    ``unchanged`` by the merge. Subsequent runs process only new files.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/current_matches"
    table = KeyedTable(spark, path, CURRENT_MATCHES_SCHEMA, ["match_number"])
    points = feed.points(spark, data_dir)
    venues = read_venue_entries(spark, data_dir)
    get_latest_matches = partial(
        last_lines, points=points, venues=venues, season=season
    )
    for load_id, lines in feed.get_ledger(table, data_dir, "raw_matches").open_loads():
        initial_lines, incremental_lines = split_by_received_at(lines, cutoff)
        merge_matches(table, f"first-{load_id}", get_latest_matches(initial_lines))
        merge_matches(table, f"second-{load_id}", get_latest_matches(incremental_lines))

    attributes = struct(*_ATTRIBUTE_COLUMNS)
    lines_at_cutoff, _ = split_by_received_at(feed.matches(spark, data_dir), cutoff)
    baseline = get_latest_matches(lines_at_cutoff).select(
        "match_number", attributes.alias("before")
    )
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == attributes, "unchanged")
        .otherwise("updated")
    )
    joined = table.read().join(baseline, "match_number", "left")
    return joined.select(
        "match_number", *_ATTRIBUTE_COLUMNS, change_type.alias("change")
    )
