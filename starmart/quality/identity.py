"""Entity resolution for players across name spellings and teams.

The feed identifies players by name only. A *form* is a normalized name, and one player's forms
within one team make up a *stint*. A player's stints are linked by transfers. Ambiguous names are
left unmerged, since a false split is easier to detect and fix than a false merge.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    mode,
    struct,
    substring_index,
    trim,
    try_divide,
    unix_date,
    when,
)

from starmart.functions.cricket import explode_players
from starmart.functions.parsing import iso_date
from starmart.functions.text import is_non_empty, normalize_name
from starmart.operators.graph import connected_components
from starmart.operators.joins import lookup
from starmart.operators.running import with_row_number
from starmart.operators.similar_text import find_single_edit_pairs
from starmart.sources import feed
from starmart.storage.scratch import materialize, store

# A typo's match count is at most this share of the correct name's. If the first name or initials
# (which distinguish siblings) are the same, a count within the absolute threshold also qualifies.
_TYPO_MAX_SHARE = 0.25
_TYPO_MATCH_THRESHOLD = 2

# Days a player is assumed to stay with a team after a single match. This padding is divided by
# the number of distinct match days observed.
_DAYS_AFTER_ONE_MATCH = 14


def _get_name_appearances(deliveries: DataFrame, match_seasons: DataFrame) -> DataFrame:
    """Return the spellings in each match, preferring the match's season over the delivery's."""
    appearances = materialize(
        deliveries.select("match_id", "season", "start_date", explode_players())
        .filter(is_non_empty("player_name", "team"))
        .distinct()
    )
    normalized_names = (
        appearances.select("player_name")
        .distinct()
        .withColumn("form", normalize_name("player_name"))
    )
    seasons = match_seasons.toDF("match_id", "listed_season")
    return lookup(
        lookup(appearances, normalized_names, "player_name"), seasons, "match_id"
    ).select(
        "team",
        "player_name",
        "form",
        "match_id",
        expr("coalesce(nullif(listed_season, ''), nullif(season, ''))").alias("season"),
        unix_date(iso_date("start_date")).alias("day"),
    )


def _find_typo_links(appearances: DataFrame, name_stats: DataFrame) -> DataFrame:
    """Link each rare normalized name to the most frequent one in its team at edit distance 1.

    All names are candidates, but pairs that appear in the same match are excluded. Each typo links
    to only one name, so it cannot merge two siblings whose names are both one edit away from it.
    """
    name_profiles = name_stats.select(
        "team", "form", struct("matches", "form", "first_word")
    )
    is_rare = f"""rare.matches <= usual.matches * {_TYPO_MAX_SHARE}
        OR rare.matches <= {_TYPO_MATCH_THRESHOLD} AND rare.first_word = usual.first_word"""
    candidate_pairs = materialize(
        find_single_edit_pairs(name_stats, ["team"], "form")
        .join(name_profiles.toDF("team", "text_a", "a"), ["team", "text_a"])
        .join(name_profiles.toDF("team", "text_b", "b"), ["team", "text_b"])
        .selectExpr(
            "team", "text_a", "text_b", "least(a, b) AS rare", "greatest(a, b) AS usual"
        )
        .filter(is_rare)
    )
    match_rosters = appearances.select("team", "form", "match_id")
    cooccurring_pairs = candidate_pairs.join(
        match_rosters.toDF("team", "text_a", "match_id"), ["team", "text_a"]
    ).join(
        match_rosters.toDF("team", "text_b", "match_id"),
        ["team", "text_b", "match_id"],
        "left_semi",
    )
    return (
        candidate_pairs.join(
            cooccurring_pairs, ["team", "text_a", "text_b"], "left_anti"
        )
        .groupBy("team", "rare")
        .agg(F.max("usual").alias("usual"))
        .selectExpr(
            "struct(team, rare.form) AS source", "struct(team, usual.form) AS target"
        )
    )


def _merge_overlapping_periods(intervals: DataFrame) -> DataFrame:
    """Group each normalized name's overlapping intervals into periods, numbered by ``step``.

    An interval spans a stint's ``first_day`` to its ``last_day`` within one season.
    """
    start_keys = ["form", "season", "first_day"]
    # These windows hold one row per day, however many players share the name.
    season_window = Window.partitionBy("form", "season").orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        season_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        intervals.groupBy(*start_keys)
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("opens", coalesce(col("first_day") > max_previous_end, lit(True)))
        .withColumn(
            "step",
            count_if("opens").over(Window.partitionBy("form").orderBy(*start_keys)),
        )
    )
    return lookup(intervals, periods.select(*start_keys, "step"), start_keys).select(
        "form", "stint", "step"
    )


def _transfers(appearances: DataFrame, stints: DataFrame) -> DataFrame:
    """Link stints where a name leaves exactly one team and joins exactly one in the next period.

    Transfers can occur mid-season. Stints whose dates overlap in any season are treated as
    different players and are not linked. A stint with no valid date in a season spans all of it.
    """
    last_day = F.max("day") + try_divide(
        lit(_DAYS_AFTER_ONE_MATCH), count_distinct("day")
    )
    intervals = (
        appearances.join(stints, ["team", "form"])
        .filter("season IS NOT NULL")
        .groupBy("stint", "season")
        .agg(
            coalesce(F.min("day"), lit(-math.inf)).alias("first_day"),
            coalesce(last_day, lit(math.inf)).alias("last_day"),
        )
    )
    active_periods = _merge_overlapping_periods(
        materialize(stints.select("form", "stint").join(intervals, "stint"))
    )
    stint_changes = (
        active_periods.withColumn(
            "steps", collect_set("step").over(Window.partitionBy("form", "stint"))
        )
        .selectExpr(
            "form",
            "stint",
            "steps",
            "stack(2, step, 1, step + 1, -1) AS (step, change)",
        )
        .groupBy("form", "step", "stint", "steps")
        .agg(F.sum("change").alias("change"))
    )
    old_stint, new_stint = (
        when(count_if(condition) == 1, F.max(when(condition, struct("stint", "steps"))))
        for condition in (col("change") < 0, col("change") > 0)
    )
    return (
        stint_changes.groupBy("form", "step")
        .agg(old_stint.alias("old"), new_stint.alias("new"))
        .filter(~arrays_overlap("old.steps", "new.steps"))
        .selectExpr("old.stint AS source", "new.stint AS target")
    )


def _with_component(
    df: DataFrame, vertex_col: str, edges: DataFrame, component_col: str
) -> DataFrame:
    """Add each vertex's connected component as ``component_col``; an isolated vertex is its own."""
    components = connected_components(materialize(edges)).toDF(
        vertex_col, component_col
    )
    return df.join(components, vertex_col, "left").withColumn(
        component_col, coalesce(component_col, vertex_col)
    )


def resolve_players(deliveries: DataFrame, match_seasons: DataFrame) -> DataFrame:
    """Resolve player identities in the deliveries, returning one row per team and spelling.

    ``match_seasons`` must have two columns: match number and season, in that order.
    """
    appearances = materialize(_get_name_appearances(deliveries, match_seasons))
    first_word = substring_index(trim("player_name"), " ", 1)
    name_stats = materialize(
        appearances.groupBy("team", "form").agg(
            count_distinct("match_id").alias("matches"),
            normalize_name(mode(first_word, deterministic=True)).alias("first_word"),
        )
    )
    keyed_names = name_stats.withColumn("name", struct("team", "form"))
    stints = materialize(
        _with_component(
            keyed_names, "name", _find_typo_links(appearances, name_stats), "stint"
        )
    )
    transfers = _transfers(appearances, stints.select("team", "form", "stint"))
    identities = _with_component(stints, "stint", transfers, "person")

    spellings = materialize(
        appearances.groupBy("team", "form", "player_name")
        .agg(
            count_distinct("match_id").alias("match_count"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
        .join(identities.select("team", "form", "person"), ["team", "form"])
    )
    most_frequent_name = min_by(
        "player_name", struct(-col("match_count"), "player_name")
    )
    canonical_names = spellings.groupBy("person").agg(
        most_frequent_name.alias("canonical_name")
    )
    players = with_row_number(
        canonical_names, ["canonical_name", "person"], "player_id"
    )
    return spellings.join(players, "person").select(
        "team",
        "player_name",
        "player_id",
        "canonical_name",
        "match_count",
        "first_season",
        "last_season",
    )


def player_identity_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign one id per player across misspellings and transfers, keeping namesakes separate.

    Writes ``player_identities`` with one row per team and spelling, for joining to deliveries.
    ``canonical_name`` is the player's most frequent spelling.
    """
    seasons = feed.current_matches(spark, data_dir, "season")
    identities = resolve_players(feed.deliveries(spark, data_dir), seasons)
    return store(identities, output_dir, "player_identities")
