"""Build the player fact table: batting and bowling statistics per player and match.

Each delivery is exploded into a striker row and a bowler row, and one aggregation covers both.
This needs a single scan and a single shuffle, and produces additive measures that can be merged
with those of later loads. Role and rates are derived from the totals in the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from starmart.functions.cricket import (
    BALLS_PER_OVER,
    BOWLER_DISMISSALS,
    is_bowler_wicket,
)
from starmart.functions.keys import UNKNOWN_VENUE_ID
from starmart.operators.joins import lookup
from starmart.operators.mapping import Schema, conform_to_schema
from starmart.plans import star_tables
from starmart.sources.inputs import UNSCOPED, get_scope

# Delivery columns required to build the fact table.
BALL_COLUMNS = (
    "match_id",
    "batting_team",
    "bowling_team",
    "striker",
    "bowler",
    "runs_off_bat",
    "extras",
    "wicket_type",
)


def explode_player_roles(balls: DataFrame) -> DataFrame:
    """Explode each delivery into a striker row and a bowler row.

    Adds ``player_name``, ``team`` and ``at_bat``, which is true for the striker.
    """
    return balls.selectExpr("*", "explode(array(true, false)) AS at_bat").selectExpr(
        "*",
        "IF(at_bat, striker, bowler) AS player_name",
        "IF(at_bat, batting_team, bowling_team) AS team",
    )


def tally(
    player_deliveries: DataFrame,
    *group_cols: Column | str,
    dismissals: Sequence[str] = BOWLER_DISMISSALS
) -> DataFrame:
    """Aggregate the output of ``explode_player_roles`` into batting and bowling totals per group.

    Every row counts as a ball, including wides and no-balls. ``runs_given`` excludes extras.
    """
    return (
        player_deliveries.withColumn("takes_wicket", is_bowler_wicket(dismissals))
        .groupBy(*group_cols)
        .agg(
            expr("sum(IF(at_bat, coalesce(runs_off_bat, 0), 0)) AS runs_scored"),
            expr("count_if(at_bat) AS balls_faced"),
            expr("count_if(at_bat AND runs_off_bat = 4) AS fours"),
            expr("count_if(at_bat AND runs_off_bat = 6) AS sixes"),
            expr("count_if(NOT at_bat) AS balls_bowled"),
            expr("sum(IF(at_bat, 0, coalesce(extras, 0))) AS extras"),
            expr("sum(IF(at_bat, 0, coalesce(runs_off_bat, 0))) AS runs_given"),
            expr("count_if(NOT at_bat AND takes_wicket) AS wickets"),
        )
    )


def aggregate_player_match_stats(
    balls: DataFrame,
    scope: Schema = UNSCOPED,
    dismissals: Sequence[str] = BOWLER_DISMISSALS,
) -> DataFrame:
    """Apply ``tally`` per match and player to a batch or streaming DataFrame.

    If the match id or player name is null, batting and bowling rows are grouped separately
    because they cannot be assumed to belong to the same player.
    """
    has_null_key = col("match_id").isNull() | col("player_name").isNull()
    is_unidentified_batter = (has_null_key & col("at_bat")).alias("kept_apart")
    group_cols = [*scope, "match_id", "player_name", is_unidentified_batter]
    return tally(explode_player_roles(balls), *group_cols, dismissals=dismissals)


def with_role_and_rates(totals: DataFrame) -> DataFrame:
    """Add ``role``, ``strike_rate`` and ``economy_rate`` to per-match totals.

    Rates are rounded to two decimals and are 0.0 when the ball count is zero. Rows with a null
    ``match_id`` keep their runs and wickets, but their ball counts are set to 0.
    """
    balls_faced = col("balls_faced")
    balls_bowled = col("balls_bowled")
    has_match_id = col("match_id").isNotNull()

    def round_rate(rate: Column) -> Column:
        return coalesce(F.round(rate, 2), lit(0.0))

    role = (
        when(balls_bowled == 0, "Batsman")
        .when(balls_faced == 0, "Bowler")
        .otherwise("All-rounder")
    )
    return totals.withColumns(
        {
            "role": role,
            "balls_faced": when(has_match_id, balls_faced).otherwise(0),
            "balls_bowled": when(has_match_id, balls_bowled).otherwise(0),
        }
    ).withColumns(
        {
            "strike_rate": round_rate(try_divide("runs_scored", balls_faced) * 100),
            "economy_rate": round_rate(
                try_divide("runs_given", balls_bowled / BALLS_PER_OVER)
            ),
        }
    )


def player_stats_table(
    deliveries: DataFrame,
    players: DataFrame,
    scope: Schema = UNSCOPED,
    dismissals: Sequence[str] = BOWLER_DISMISSALS,
) -> DataFrame:
    """Build the fact table from warehouse deliveries and players. Unmatched names get a null id."""
    match_stats = with_role_and_rates(
        aggregate_player_match_stats(deliveries, scope, dismissals)
    )
    keyed_stats = match_stats.join(
        players.drop("team"), [*scope, "player_name"], "left"
    )
    return conform_to_schema(keyed_stats, {**scope, **star_tables.PLAYER_STATS})


def with_player_and_venue(
    fact_df: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add ``player_name``, ``team`` and ``venue_id`` to the fact table, preserving its row count.

    If amended rows give a match more than one venue, the smallest ``venue_id`` is used.
    """
    scope = get_scope(fact_df)
    match_venues = matches.groupBy(*scope, "match_id").agg(
        F.min("venue_id").alias("venue_id")
    )
    fact_with_venue = lookup(fact_df, match_venues, [*scope, "match_id"]).fillna(
        {"venue_id": UNKNOWN_VENUE_ID}
    )
    return fact_with_venue.join(players, [*scope, "player_id"], "left")
