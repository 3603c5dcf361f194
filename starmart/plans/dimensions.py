"""Transform the raw inputs into the five cleaned, keyed tables that support the fact table.

``scope`` holds the columns that identify independent tournaments, as in ``RawInputs``. They come
first in every result, so a single plan can build warehouses for any number of tournaments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, min_by, row_number

from starmart.functions import keys
from starmart.functions.cricket import explode_players
from starmart.functions.numbers import null_to_zero
from starmart.functions.text import blank_to_na
from starmart.operators.joins import BulkLookup, lookup
from starmart.operators.mapping import Schema, conform_to_schema
from starmart.operators.running import with_row_number
from starmart.operators.versions import get_latest_per_key
from starmart.plans import star_tables
from starmart.sources.inputs import UNSCOPED

_VENUE_DEFAULTS = {
    "venue": "",
    "city": "",
    "state": keys.DEFAULT_STATE,
    "country": keys.DEFAULT_COUNTRY,
}


def _fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with 0 in the given columns, preserving their data types."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: null_to_zero(name).cast(dtypes[name]) for name in columns}
    )


def _get_stadium_venues(stadiums: DataFrame, scope: Schema) -> DataFrame:
    # Each window partition is bounded by one stadium list, which does not grow with match volume.
    state_window = Window.partitionBy(*scope, keys.state_code("state")).orderBy(
        "entry_no"
    )
    venue_id = keys.venue_key("state", row_number().over(state_window))
    return stadiums.fillna(_VENUE_DEFAULTS).withColumns(
        {"origin": lit("stadiums"), "venue_id": venue_id}
    )


def _get_match_venues(matches: DataFrame, scope: Schema) -> DataFrame:
    venues = (
        matches.select(*scope, "venue", "city").fillna("", ["venue", "city"]).distinct()
    )
    return with_row_number(
        venues, ["venue", "city"], "entry_no", keys=list(scope)
    ).withColumns(
        {
            "origin": lit("matches"),
            "venue_id": keys.venue_key(lit(keys.DEFAULT_STATE), "entry_no"),
            "state": lit(keys.DEFAULT_STATE),
            "country": lit(keys.DEFAULT_COUNTRY),
        }
    )


def venue_entries(
    stadiums: DataFrame, matches: DataFrame, scope: Schema = UNSCOPED
) -> DataFrame:
    """Return the venue dimension rows, including ``entry_no`` and ``origin``.

    Each id is a state code plus a sequence number in list order. A tournament without a stadium
    list falls back to the venues in its matches, numbered alphabetically with an unknown state.
    """
    if scope:
        fallback_matches = lookup(
            matches, stadiums.select(*scope).distinct(), list(scope), "left_anti"
        )
        entries = _get_stadium_venues(stadiums, scope).unionByName(
            _get_match_venues(fallback_matches, scope)
        )
    elif stadiums.isEmpty():
        entries = _get_match_venues(matches, scope)
    else:
        entries = _get_stadium_venues(stadiums, scope)
    return entries.select(*scope, "entry_no", "origin", *star_tables.VENUES)


def points_table(points: DataFrame, season: str, scope: Schema = UNSCOPED) -> DataFrame:
    """Build the standings table, downcasting numeric columns and adding the season and its key."""
    keyed_points = points.withColumns(
        {
            "season": lit(season),
            "season_id": keys.season_key(season, col("ranking").try_cast("int")),
        }
    )
    column_mapping = {
        "matches": "matches_played",
        "for": "runs_for",
        "against": "runs_against",
    }
    typed_points = conform_to_schema(
        keyed_points, {**scope, **star_tables.POINTS_TABLE}, column_mapping
    )
    return _fill_nulls_with_zero(typed_points, "tie", "no_results", "net_run_rate")


def _get_team1_rankings(points: DataFrame, scope: Schema) -> DataFrame:
    """Select the ranking from every standings row, aliasing ``team`` to the join key ``team1``."""
    return points.selectExpr(*scope, "team AS team1", "ranking", "line_no")


def with_venue_id(
    df: DataFrame, venues: DataFrame, scope: Schema = UNSCOPED
) -> DataFrame:
    """Add ``venue_id`` by looking up the last entry for each ``venue`` in ``venue_entries``."""
    venue_ids = get_latest_per_key(venues, [*scope, "venue"], "entry_no", ["venue_id"])
    return lookup(df, venue_ids, [*scope, "venue"]).fillna(
        {"venue_id": keys.UNKNOWN_VENUE_ID}
    )


def build_match_table(
    matches: DataFrame,
    points: DataFrame,
    venues: DataFrame,
    season: str,
    scope: Schema = UNSCOPED,
) -> DataFrame:
    """Add keys to every match row. The join fans out if team1 has multiple standings rows."""
    ranked_matches = matches.join(
        _get_team1_rankings(points, scope).drop("line_no"), [*scope, "team1"], "left"
    )
    ranking = col("ranking").try_cast("int")
    keyed_matches = with_venue_id(ranked_matches, venues, scope).withColumns(
        {
            "season_id": keys.match_season_key(season, ranking),
            "match_id": keys.match_key(season, ranking, "match_number"),
            "match_referee": blank_to_na("match_referee"),
        }
    )
    typed_matches = conform_to_schema(
        keyed_matches, {**scope, **star_tables.MATCHES}, {"date": "match_date"}
    )
    return _fill_nulls_with_zero(typed_matches, "winner_runs", "winner_wickets")


def with_match_key(
    matches: DataFrame, points: DataFrame, season: str, scope: Schema = UNSCOPED
) -> DataFrame:
    """Add a single ``match_key`` to each match row, using the last ranking listed for team1."""
    rankings = get_latest_per_key(
        _get_team1_rankings(points, scope), [*scope, "team1"], "line_no", ["ranking"]
    )
    ranked_matches = lookup(matches, rankings, [*scope, "team1"])
    match_key = keys.match_key(season, "ranking", "match_number")
    return ranked_matches.withColumn("match_key", match_key).drop("ranking")


def build_match_key_lookup(
    matches: DataFrame, points: DataFrame, season: str, scope: Schema = UNSCOPED
) -> BulkLookup:
    """Build a ``match_number`` to ``match_key`` lookup from the latest row of each match."""
    numbered_matches = matches.filter(col("match_number").isNotNull())
    latest_matches = get_latest_per_key(
        numbered_matches, [*scope, "match_number"], "line_no", ["team1"]
    )
    keyed_matches = with_match_key(latest_matches, points, season, scope).drop("team1")
    return BulkLookup(keyed_matches, [*scope, "match_number"])


def rekey_matches(df: DataFrame, key_lookup: BulkLookup) -> DataFrame:
    """Replace ``match_id`` with the warehouse key, keeping the source id as ``match_number``."""
    joined_df = key_lookup.attach(df.withColumnRenamed("match_id", "match_number"))
    match_key = keys.key_or_unknown("match_key", "match_number")
    return joined_df.withColumn("match_id", match_key).drop("match_key")


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Fill nulls in each extras category with 0, and blank dismissal fields with ``N/A``."""
    return _fill_nulls_with_zero(
        deliveries, "wides", "legbyes", "byes", "noballs"
    ).withColumns(
        {name: blank_to_na(name) for name in ("wicket_type", "player_dismissed")}
    )


def build_delivery_table(
    deliveries: DataFrame, key_lookup: BulkLookup, scope: Schema = UNSCOPED
) -> DataFrame:
    """Clean every delivery row and assign its match key from ``build_match_key_lookup``."""
    keyed_deliveries = rekey_matches(clean_deliveries(deliveries), key_lookup)
    return conform_to_schema(keyed_deliveries, {**scope, **star_tables.DELIVERIES})


def first_team(appearances: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per group with its first non-null team in code point order."""
    # Spark uses a sort aggregate for a string minimum, so deduplicate with a hash aggregate first.
    # Use min_by because the optimizer would remove the distinct as redundant under a plain min.
    distinct_teams = appearances.select(*group_cols, "team").distinct()
    return distinct_teams.groupBy(*group_cols).agg(min_by("team", "team").alias("team"))


def get_player_teams(deliveries: DataFrame, scope: Schema = UNSCOPED) -> DataFrame:
    """Return each distinct player name in the deliveries with its ``first_team``."""
    appearances = deliveries.select(*scope, explode_players()).filter(
        col("player_name").isNotNull()
    )
    return first_team(appearances, *scope, "player_name")


def player_table(deliveries: DataFrame, scope: Schema = UNSCOPED) -> DataFrame:
    """Build the player dimension, assigning consecutive ids from 1 by name in code point order."""
    players = with_row_number(
        get_player_teams(deliveries, scope), ["player_name"], "player_id", [*scope]
    )
    return conform_to_schema(players, {**scope, **star_tables.PLAYERS})
