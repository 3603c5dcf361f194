"""Reports on match results, using the latest record for each match."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lower,
    max_by,
    struct,
    when,
)

from starmart.functions.cricket import (
    BALLS_PER_INNINGS,
    SCORE_COLUMNS,
    WICKETS_PER_INNINGS,
    has_distinct_teams,
    in_main_innings,
    is_decided,
    is_legal,
    is_wicket,
    per_over,
    explode_teams,
    total_runs,
)
from starmart.functions.numbers import one_if
from starmart.functions.parsing import short_date
from starmart.functions.text import NOT_AVAILABLE, is_non_empty
from starmart.operators.running import with_range_blocks, with_running_sums
from starmart.sources import feed
from starmart.storage.scratch import materialize

_POINTS_PER_WIN = 2
_KNOCKOUT_TYPES = ("Semi Final", "Final")


def _team_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs and balls per match and team. An all-out team is charged its full overs."""
    is_all_out = count_if(is_wicket()) >= WICKETS_PER_INNINGS
    return (
        feed.read_innings_balls(spark, data_dir, "batting_team", *SCORE_COLUMNS)
        .filter(in_main_innings())
        .groupBy(
            col("match_id").alias("match_number"), col("batting_team").alias("team")
        )
        .agg(
            F.sum(total_runs()).alias("runs"),
            when(is_all_out, BALLS_PER_INNINGS)
            .otherwise(count_if(is_legal()))
            .alias("balls"),
        )
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's group-stage standings from match results and deliveries.

    A win earns two points and an undecided match one; teams with equal points share a rank. Net
    run rate is runs per over scored minus runs per over conceded in decided matches, with
    deliveries deduplicated to their latest version.
    """
    matches = feed.current_matches(
        spark, data_dir, "season", "match_type", "team1", "team2", "winner"
    )
    team_matches = matches.filter(
        (col("match_type") == "Group")
        & col("season").isNotNull()
        & has_distinct_teams()
    ).select(
        "season",
        "match_number",
        "winner",
        is_decided().alias("decided"),
        explode_teams(),
    )
    standings = materialize(
        team_matches.groupBy("season", "team")
        .agg(
            count_if(col("winner") == col("team")).alias("won"),
            count_if(col("winner") == col("opponent")).alias("lost"),
            count_if(~col("decided")).alias("undecided"),
        )
        .withColumn("points", _POINTS_PER_WIN * col("won") + col("undecided"))
    )

    run_rate_for, run_rate_against = (
        per_over(
            F.sum(when(condition, col("runs"))), F.sum(when(condition, col("balls")))
        )
        for condition in (col("batted"), ~col("batted"))
    )
    net_run_rates = (
        team_matches.filter("decided")
        .join(_team_batting_totals(spark, data_dir), ["match_number", "team"])
        .selectExpr("season", "runs", "balls", "stack(2, team, true, opponent, false)")
        .toDF("season", "runs", "balls", "team", "batted")
        .groupBy("season", "team")
        .agg((run_rate_for - run_rate_against).alias("net_run_rate"))
    )

    # Rank over distinct points totals rather than all teams to keep the window small.
    points_window = Window.partitionBy("season").orderBy(desc("points"))
    rank = F.sum("count").over(points_window) - col("count") + 1
    ranks = (
        standings.groupBy("season", "points")
        .count()
        .withColumn("place", rank.cast("int"))
    )
    return (
        standings.join(net_run_rates, ["season", "team"], "left")
        .join(ranks, ["season", "points"])
        .select(*standings.columns, "net_run_rate", "place")
    )


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team pair's head-to-head record, largest run margin and latest result."""
    matches = feed.current_matches(
        spark, data_dir, "team1", "team2", "winner", "winner_runs", "match_date"
    )
    pair_results = matches.filter(has_distinct_teams()).select(
        "match_number",
        least("team1", "team2").alias("team_a"),
        greatest("team1", "team2").alias("team_b"),
        when(is_decided(), col("winner")).alias("winner"),
        when(is_decided() & (col("winner_runs") > 0), col("winner_runs")).alias(
            "margin"
        ),
        short_date("match_date").alias("day"),
    )
    winner = col("winner")
    recency_key = when(col("day").isNotNull(), struct("day", "match_number"))
    return pair_results.groupBy("team_a", "team_b").agg(
        count("*").alias("played"),
        count_if(winner == col("team_a")).alias("wins_a"),
        count_if(winner == col("team_b")).alias("wins_b"),
        count_if(winner.isNull()).alias("undecided"),
        F.max("margin").alias("widest_run_margin"),
        F.max("day").alias("last_played"),
        max_by(winner, recency_key).alias("last_winner"),
    )


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest win streak (the earliest if tied) and its current streak.

    Matches without a winner or a date neither extend nor break a streak.
    """
    order_cols = ["day", "match_number"]
    results = (
        feed.read_decided_matches(spark, data_dir, "match_date")
        .withColumn("day", short_date("match_date"))
        .filter(col("day").isNotNull())
        .select(*order_cols, "winner", explode_teams())
        .select("team", *order_cols, (col("winner") == col("team")).alias("won"))
    )
    # Gaps and islands: wins with the same running count of defeats form one streak.
    results_with_defeats = with_running_sums(
        with_range_blocks(results, ["team", *order_cols]),
        ["team"],
        ["_block"],
        order_cols,
        {"defeats": one_if(~col("won"))},
    )
    win_date = when(col("won"), col("day"))
    streaks = results_with_defeats.groupBy("team", "defeats").agg(
        count("*").alias("matches"),
        count_if("won").alias("wins"),
        F.min(win_date).alias("first_day"),
        F.max(win_date).alias("last_day"),
    )
    streak_sort_key = struct("wins", -col("defeats"))
    return streaks.groupBy("team").agg(
        F.sum("matches").alias("decided"),
        F.max("wins").alias("longest_streak"),
        max_by("first_day", streak_sort_key).alias("streak_from"),
        max_by("last_day", streak_sort_key).alias("streak_to"),
        max_by("wins", "defeats").alias("current_streak"),
    )


def toss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the toss winner's win rate over a cube of season, venue and toss decision.

    A null marks a subtotal across that column, so the row with three nulls is the grand total.
    """
    matches = feed.current_matches(
        spark, data_dir, "season", "venue", "toss_winner", "toss_decision", "winner"
    )
    return (
        matches.withColumn("toss_decision", lower("toss_decision"))
        .filter(is_non_empty("season", "venue", "toss_winner", "winner"))
        .filter(col("toss_decision").isin("bat", "field"))
        .cube("season", "venue", "toss_decision")
        .agg(
            count("*").alias("match_count"),
            count_if(col("winner") == col("toss_winner")).alias("toss_winner_wins"),
        )
        .withColumn("win_share", col("toss_winner_wins") / col("match_count"))
    )


def officials_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each official's appointments by role, matches, venues and knockouts per season."""
    role_cols = ["umpire1", "umpire2", "reserve_umpire", "match_referee"]
    match_cols = ["season", "venue", "match_type"]
    appointments = feed.current_matches(
        spark, data_dir, *match_cols, *role_cols
    ).unpivot(["match_number", *match_cols], role_cols, "duty", "official")
    role = col("duty")
    knockout_match = when(col("match_type").isin(*_KNOCKOUT_TYPES), col("match_number"))
    return (
        appointments.filter(~col("official").isin("", NOT_AVAILABLE))
        .groupBy("season", "official")
        .agg(
            count_if(role.isin("umpire1", "umpire2")).alias("as_umpire"),
            count_if(role == "reserve_umpire").alias("as_reserve"),
            count_if(role == "match_referee").alias("as_referee"),
            count_distinct("match_number").alias("match_count"),
            count_distinct("venue").alias("venue_count"),
            count_distinct(knockout_match).alias("knockout_matches"),
        )
    )
