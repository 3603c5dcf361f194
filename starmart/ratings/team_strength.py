"""Elo and Colley team ratings, which adjust for opponent strength."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, trunc, try_divide

from starmart.functions.cricket import explode_teams
from starmart.functions.numbers import null_to_zero
from starmart.functions.parsing import short_date
from starmart.operators.linear_system import solve
from starmart.operators.mapping import Schema, create_empty_df
from starmart.sources import feed
from starmart.storage.scratch import materialize, materialize_with_metrics

ELO_RATINGS: Schema = {
    "team": "string",
    "rating_month": "date",
    "played": "bigint",
    "won": "bigint",
    "rating": "double",
}

STARTING_ELO = 1500.0
# A lead of this many points makes a team ten times as likely to win as to lose.
_ELO_SCALE = 400.0


def expected_score(rating: Column, opponent_rating: Column) -> Column:
    """Return a team's win probability given its Elo rating and its opponent's."""
    return 1 / (1 + F.pow(10.0, (opponent_rating - rating) / _ELO_SCALE))


def _aggregate_head_to_head(matches: DataFrame, *group_keys: str) -> DataFrame:
    """Count matches played and won per team and opponent within each group."""
    return (
        matches.select(*group_keys, "winner", explode_teams())
        .groupBy(*group_keys, "team", "opponent")
        .agg(count("*").alias("played"), expr("count_if(winner = team)").alias("won"))
    )


def team_elo_ratings(
    spark: SparkSession, data_dir: str, k_factor: float = 64.0
) -> DataFrame:
    """Compute each team's Elo rating for every month in which it played.

    All matches in a month use the start-of-month ratings. Each rating then changes by
    ``k_factor`` * (wins - expected wins) / matches played. Months must be processed sequentially,
    so each is one Spark step that updates all teams at once.
    """
    month = trunc(short_date("match_date"), "month")
    matches = feed.read_decided_matches(spark, data_dir, "match_date").withColumn(
        "rating_month", month
    )
    head_to_head, metrics = materialize_with_metrics(
        _aggregate_head_to_head(matches.dropna(), "rating_month").sortWithinPartitions(
            "rating_month"
        ),
        expr("collect_set(string(rating_month)) AS months"),
    )

    rating, opponent_rating = (
        coalesce(name, lit(STARTING_ELO)) for name in ("rating", "other_rating")
    )
    expected_wins = col("played") * expected_score(rating, opponent_rating)
    wins_above_expected = (col("won") - expected_wins).alias("surplus")
    rating_delta = k_factor * null_to_zero(
        try_divide(F.sum("surplus"), F.sum("played"))
    )
    monthly_aggs = [
        F.max("rating_month").alias("rating_month"),
        F.sum("played").alias("played"),
        F.sum("won").alias("won"),
        (F.max(rating) + rating_delta).alias("rating"),
    ]

    snapshots = [create_empty_df(spark, ELO_RATINGS)]
    for month_start in sorted(metrics["months"]):
        ratings = snapshots[-1].select("team", "rating")
        monthly_results = (
            head_to_head.filter(f"rating_month = DATE '{month_start}'")
            .join(ratings, "team", "left")
            .join(ratings.toDF("opponent", "other_rating"), "opponent", "left")
            .select(
                "team", "rating_month", "played", "won", "rating", wins_above_expected
            )
        )
        with_idle_teams = monthly_results.unionByName(ratings, allowMissingColumns=True)
        snapshots.append(
            materialize(with_idle_teams.groupBy("team").agg(*monthly_aggs))
        )
    return reduce(DataFrame.union, snapshots).filter(col("played").isNotNull())


def team_adjusted_ratings(
    spark: SparkSession, data_dir: str, precision: float = 5e-4
) -> DataFrame:
    """Compute Colley ratings, which are centered on 0.5 and adjust for strength of schedule.

    For each team, (2 + matches) * rating equals 1 + (won - lost) / 2 plus the opponent's rating
    for each match. ``precision`` bounds each rating's relative error against the exact solution.
    ``opponent_rating`` is the mean opponent rating across the team's matches.
    """
    head_to_head = materialize(
        _aggregate_head_to_head(feed.read_decided_matches(spark, data_dir))
    )
    won = F.sum("won")
    lost = F.sum("played") - F.sum("won")
    equations = head_to_head.groupBy(col("team").alias("node")).agg(
        (F.sum("played") + 2.0).alias("diagonal"),
        lit(0.5).alias("x"),
        ((won - lost) / 2).alias("residual"),
    )
    off_diagonal = head_to_head.selectExpr(
        "opponent AS source", "team AS target", "-double(played) AS weight"
    )

    def has_converged(max_residual: float, min_rating: float) -> bool:
        # Every row is diagonally dominant by 2, so the error is at most half the largest residual.
        return max_residual / 2 <= max(precision * min_rating, 1e-12)

    ratings = solve(equations, off_diagonal, has_converged)
    mean_opponent_rating = F.sum(col("played") * col("x")) / F.sum("played")
    return (
        head_to_head.join(ratings.toDF("opponent", "x"), "opponent")
        .groupBy("team")
        .agg(
            won.alias("won"),
            lost.alias("lost"),
            mean_opponent_rating.alias("opponent_rating"),
        )
        .join(ratings.toDF("team", "rating"), "team")
        .select("team", "won", "lost", "rating", "opponent_rating")
    )
