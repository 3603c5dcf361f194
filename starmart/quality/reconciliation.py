"""Reconciliation checks across the raw inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    split,
    when,
)

from starmart.functions.cricket import (
    BALLS_PER_OVER,
    in_main_innings,
    per_over,
    total_runs,
)
from starmart.functions.keys import DEFAULT_SEASON
from starmart.functions.numbers import null_to_zero
from starmart.functions.parsing import matches_pattern
from starmart.functions.text import lower_trim
from starmart.operators.joins import lookup
from starmart.sources import feed

# The published net run rate is rounded to three decimal places.
_RATE_TOLERANCE = 0.0006


def _find_unknown_names(
    match_names: DataFrame,
    delivery_names: DataFrame,
    lookup_df: DataFrame,
    lookup_name: str,
) -> DataFrame:
    """Find names in any column of either input that are missing from the one-column lookup."""

    def explode_name_counts(df: DataFrame, count_exprs: Sequence[str]) -> DataFrame:
        counts = df.groupBy(*df.columns).count()
        return counts.selectExpr(
            f"explode(array({', '.join(df.columns)})) AS name", *count_exprs
        )

    name_counts = (
        explode_name_counts(match_names, ["count AS match_uses", "0L AS delivery_uses"])
        .union(explode_name_counts(delivery_names, ["0L", "count"]))
        .filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.sum("match_uses").alias("match_uses"),
            F.sum("delivery_uses").alias("delivery_uses"),
        )
    )
    known_names = lookup_df.toDF("name").distinct()
    suggestions = known_names.groupBy(lower_trim("name").alias("form")).agg(
        F.min("name").alias("suggestion")
    )
    unmatched = name_counts.join(known_names, "name", "left_anti").withColumn(
        "form", lower_trim("name")
    )
    return unmatched.join(suggestions, "form", "left").select(
        lit(lookup_name).alias("lookup"),
        col("name").alias("missed_value"),
        "match_uses",
        "delivery_uses",
        "suggestion",
    )


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report teams missing from the standings and venues missing from the stadium list.

    These names get default keys in the warehouse. Each row includes occurrence counts and, as
    ``suggestion``, a known name that matches after lowercasing and trimming, if there is one.
    """
    matches = feed.matches(spark, data_dir)
    deliveries = feed.deliveries(spark, data_dir)
    teams = _find_unknown_names(
        matches.select("team1", "team2"),
        deliveries.select("batting_team", "bowling_team"),
        feed.points(spark, data_dir).select("team"),
        "team",
    )
    venues = _find_unknown_names(
        matches.select("venue"),
        deliveries.select("venue"),
        feed.stadiums(spark, data_dir).select("venue"),
        "venue",
    )
    return teams.union(venues)


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each match's winner from its deliveries and compare it with the recorded winner.

    ``status`` is ``agrees`` or ``differs`` when both sources have a winner. Otherwise it is
    ``no_match_line`` (no match record), ``no_balls`` (no deliveries), ``no_result`` (no recorded
    winner) or ``undecided`` (tied scores or a missing innings). Only the latest version of each
    delivery is counted, and tie-breakers are excluded.
    """
    balls = feed.read_innings_balls(
        spark, data_dir, "batting_team", "runs_off_bat", "extras"
    )
    innings_totals = (
        balls.filter(in_main_innings())
        .groupBy("match_id", "innings", "batting_team")
        .agg(F.sum(total_runs()).alias("runs"))
    )
    is_first_innings = col("innings") == 1
    is_second_innings = col("innings") == 2
    match_totals = innings_totals.groupBy("match_id").agg(
        F.sum(when(is_first_innings, col("runs"))).alias("first_runs"),
        F.sum(when(is_second_innings, col("runs"))).alias("second_runs"),
        F.min(when(is_first_innings, col("batting_team"))).alias("first_team"),
        F.min(when(is_second_innings, col("batting_team"))).alias("second_team"),
    )
    recorded_results = feed.current_matches(spark, data_dir, "winner").selectExpr(
        "match_number AS match_id",
        "nullif(winner, '') AS recorded_winner",
        "true AS has_line",
    )
    run_margin = col("first_runs") - col("second_runs")
    derived_winner = when(run_margin > 0, col("first_team")).when(
        run_margin < 0, col("second_team")
    )
    status = (
        when(col("has_line").isNull(), "no_match_line")
        .when(coalesce("first_runs", "second_runs").isNull(), "no_balls")
        .when(col("recorded_winner").isNull(), "no_result")
        .when(derived_winner.isNull(), "undecided")
        .when(derived_winner == col("recorded_winner"), "agrees")
        .otherwise("differs")
    )
    return match_totals.join(recorded_results, "match_id", "full").select(
        "match_id",
        "first_runs",
        "second_runs",
        derived_winner.alias("derived_winner"),
        "recorded_winner",
        status.alias("status"),
    )


def _parse_run_rate(column: str) -> Column:
    """Parse a ``runs/overs.balls`` string into runs per over, or null if it is malformed."""
    runs, overs, balls = (
        split(column, "[/.]")[part].cast("bigint") for part in range(3)
    )
    well_formed = matches_pattern(column, r"[0-9]{1,9}/[0-9]{1,9}\.[0-5]")
    return when(well_formed, per_over(runs, overs * BALLS_PER_OVER + balls))


def points_reconciliation(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Check each published standings row against the match results and for internal consistency.

    ``record_agrees`` is true if the played and won counts equal those of the season's group matches.
    ``rate_agrees`` is true if the published totals reproduce the published net run rate.
    """
    matches = feed.current_matches(
        spark, data_dir, "season", "match_type", "team1", "team2", "winner"
    )
    team_records = (
        matches.filter((col("season") == season) & (col("match_type") == "Group"))
        .select(
            "winner", explode(array_distinct(array("team1", "team2"))).alias("team")
        )
        .groupBy("team")
        .agg(count("*").alias("played"), expr("count_if(winner = team)").alias("wins"))
    )
    played = null_to_zero("played")
    wins = null_to_zero("wins")
    record_agrees = played.eqNullSafe(col("matches_played")) & wins.eqNullSafe(
        col("won")
    )
    rate_diff = col("rate_for") - col("rate_against") - col("net_run_rate")
    return (
        lookup(feed.points(spark, data_dir), team_records, "team")
        .withColumns(
            {
                "rate_for": _parse_run_rate("runs_for"),
                "rate_against": _parse_run_rate("runs_against"),
            }
        )
        .select(
            "line_no",
            "team",
            played.alias("played_found"),
            wins.alias("won_found"),
            record_agrees.alias("record_agrees"),
            "rate_for",
            "rate_against",
            (F.abs(rate_diff) <= _RATE_TOLERANCE).alias("rate_agrees"),
        )
    )
