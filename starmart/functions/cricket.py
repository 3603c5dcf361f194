"""Cricket scoring rules, as column expressions over delivery and match rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

from starmart.functions.numbers import one_if
from starmart.functions.text import as_column

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 50
BALLS_PER_INNINGS = BALLS_PER_OVER * OVERS_PER_INNINGS
WICKETS_PER_INNINGS = 10
FIRST_MIDDLE_OVER = 10
FIRST_DEATH_OVER = 40

# Approximate cost of a wicket, in runs, in a fifty-over innings.
RUNS_PER_WICKET = 10

# Dismissal types credited to the bowler.
BOWLER_DISMISSALS = (
    "bowled",
    "caught",
    "lbw",
    "stumped",
    "caught and bowled",
    "hit wicket",
)

# Delivery columns required by total_runs, is_legal and is_wicket.
SCORE_COLUMNS = ("runs_off_bat", "extras", "wides", "noballs", "wicket_type")


def bat_runs() -> Column:
    """Return the runs that a ball adds to the striker's score."""
    return expr("coalesce(runs_off_bat, 0)")


def total_runs() -> Column:
    """Return the runs that a ball adds to the team's score."""
    return expr("coalesce(runs_off_bat, 0) + coalesce(extras, 0)")


def net_runs(wicket: Column) -> Column:
    """Return the striker's runs, minus ``RUNS_PER_WICKET`` if a wicket fell."""
    return bat_runs() - RUNS_PER_WICKET * one_if(wicket)


def has_valid_runs() -> Column:
    """Check whether ``runs_off_bat`` is in the valid range of 0 to 6."""
    return expr("runs_off_bat >= 0 AND runs_off_bat <= 6")


def is_boundary() -> Column:
    """Check whether the striker hit a four or a six."""
    return expr("runs_off_bat IN (4, 6)")


def is_legal() -> Column:
    """Check whether the ball counts towards the over; wides and no-balls do not."""
    return expr("coalesce(wides, 0) <= 0 AND coalesce(noballs, 0) <= 0")


def is_wicket() -> Column:
    """Check whether the batting team lost a wicket; retired hurt is not a dismissal."""
    return expr("coalesce(wicket_type, '') NOT IN ('', 'retired hurt')")


def is_bowler_wicket(dismissal_types: Sequence[str] = BOWLER_DISMISSALS) -> Column:
    """Check whether the bowler is credited with a wicket; never null."""
    return expr("coalesce(wicket_type, '')").isin(*dismissal_types)


def in_main_innings() -> Column:
    """Check whether the ball is in the first or second innings, excluding tie-breakers."""
    return expr("innings IN (1, 2)")


def in_allotted_overs() -> Column:
    """Check whether the ball is recorded within the fifty allotted overs."""
    return expr(f"ball >= 0 AND ball < {OVERS_PER_INNINGS}")


def over_number() -> Column:
    """Return the zero-based over number of a ball."""
    return expr("try_cast(ball AS int)")


def innings_phase(col_name: str = "ball") -> Column:
    """Classify a ball or over number column as ``powerplay``, ``middle`` or ``death``."""
    return expr(f"""CASE WHEN {col_name} < {FIRST_MIDDLE_OVER} THEN 'powerplay'
                 WHEN {col_name} < {FIRST_DEATH_OVER} THEN 'middle' ELSE 'death' END""")


def per_over(runs: Column | str, balls: Column | str) -> Column:
    """Return runs per six balls, unrounded; null if ``balls`` is zero."""
    return try_divide(as_column(runs) * float(BALLS_PER_OVER), balls)


def strike_rate(runs: Column | str, balls: Column | str) -> Column:
    """Return runs per hundred balls, unrounded; null if ``balls`` is zero."""
    return try_divide(as_column(runs) * 100.0, balls)


def explode_players() -> Column:
    """Unpivot the striker, non-striker and bowler into (player_name, team) rows."""
    return expr(
        """stack(3, striker, batting_team, non_striker, batting_team, bowler, bowling_team)
           AS (player_name, team)"""
    )


def explode_teams() -> Column:
    """Unpivot a match into two (team, opponent) rows, one per team."""
    return expr("stack(2, team1, team2, team2, team1) AS (team, opponent)")


def has_distinct_teams() -> Column:
    """Check whether a match row has two different teams."""
    return expr("team1 != team2")


def is_decided() -> Column:
    """Check whether the recorded winner is one of the two teams; never null."""
    return expr("coalesce(winner IN (team1, team2), false)")
