"""Player statistics by career, season and match.

As in the player fact table, every feed row counts as one ball.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from starmart.functions.cricket import strike_rate, per_over
from starmart.functions.numbers import sum_columns
from starmart.functions.text import is_non_empty
from starmart.operators.joins import lookup
from starmart.plans.facts import explode_player_roles, tally
from starmart.quality.identity import player_identity_resolution
from starmart.sources import feed
from starmart.storage.scratch import materialize


def _aggregate_career_stats(match_stats: DataFrame, *player_keys: str) -> DataFrame:
    """Aggregate per-match, per-player ``tally`` output into career statistics."""
    score = when(col("balls_faced") > 0, col("runs_scored"))
    bowling_sort_key = when(
        col("balls_bowled") > 0, struct("wickets", -col("runs_given"))
    )
    return match_stats.groupBy(*player_keys).agg(
        count("*").alias("match_count"),
        F.sum("runs_scored").alias("runs"),
        F.sum("balls_faced").alias("balls_faced"),
        strike_rate(F.sum("runs_scored"), F.sum("balls_faced")).alias("strike_rate"),
        F.max(score).alias("high_score"),
        count_if(score.between(50, 99)).alias("fifties"),
        count_if(score >= 100).alias("hundreds"),
        F.sum("wickets").alias("wickets"),
        per_over(F.sum("runs_given"), F.sum("balls_bowled")).alias("economy_rate"),
        max_by(concat_ws("/", "wickets", "runs_given"), bowling_sort_key).alias(
            "best_bowling"
        ),
    )


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career stats per player, including fifties, hundreds, high score and best bowling.

    ``best_bowling`` is formatted like ``4/31``: most wickets in a match, then fewest runs conceded.
    """
    group_keys = ["match_id", "player_name"]
    player_roles = explode_player_roles(feed.deliveries(spark, data_dir)).dropna(
        subset=group_keys
    )
    return _aggregate_career_stats(tally(player_roles, *group_keys), "player_name")


def resolved_player_careers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute career stats per resolved player, merging misspellings and separating namesakes.

    Returns the ``player_careers`` metrics keyed by the IDs from ``player_identity_resolution``.
    Deliveries missing the player's team are matched on name alone. Ambiguous or unmatched names
    are aggregated under their original spelling with a null ``player_id``.
    """
    group_keys = ["match_id", "team", "player_name"]
    player_roles = explode_player_roles(feed.deliveries(spark, data_dir))
    raw_stats = tally(
        player_roles.dropna(subset=["match_id", "player_name"]), *group_keys
    )
    player_keys = ["player_id", "canonical_name"]
    identities = player_identity_resolution(spark, data_dir, output_dir).select(
        "team", "player_name", struct(*player_keys).alias("in_team")
    )
    unique_identity = expr(
        "IF(min(in_team) = max(in_team), min(in_team), NULL) AS by_name"
    )
    unresolved = expr(
        "struct(bigint(NULL) AS player_id, player_name AS canonical_name)"
    )
    match_stats = (
        lookup(
            raw_stats,
            identities.groupBy("player_name").agg(unique_identity),
            "player_name",
        )
        .join(identities, ["team", "player_name"], "left")
        .withColumn("player", coalesce("in_team", "by_name", unresolved))
        .select("*", "player.*")
        .groupBy("match_id", *player_keys)
        .agg(*sum_columns(*raw_stats.drop(*group_keys).columns))
    )
    return _aggregate_career_stats(match_stats, *player_keys)


def season_leaderboards(
    spark: SparkSession, data_dir: str, places: int = 10, min_balls: int = 120
) -> DataFrame:
    """Rank each season's leaders in runs, sixes, wickets, strike rate and economy, including ties.

    Rate leaderboards require at least ``min_balls`` balls, so small samples cannot top them.
    """
    player_roles = explode_player_roles(
        feed.deliveries(spark, data_dir).filter(col("season").isNotNull())
    )
    season_stats = tally(
        player_roles.filter(is_non_empty("player_name")), "season", "player_name"
    )
    balls_faced = col("balls_faced")
    balls_bowled = col("balls_bowled")
    metrics = {
        "runs": when(col("runs_scored") > 0, col("runs_scored")),
        "sixes": when(col("sixes") > 0, col("sixes")),
        "wickets": when(col("wickets") > 0, col("wickets")),
        "strike_rate": when(
            balls_faced >= min_balls, strike_rate("runs_scored", balls_faced)
        ),
        "economy": when(
            balls_bowled >= min_balls, per_over("runs_given", balls_bowled)
        ),
    }
    entries = [
        struct(lit(metric).alias("board"), score.cast("double").alias("score"))
        for metric, score in metrics.items()
    ]
    sort_key = when(col("board") == "economy", col("score")).otherwise(-col("score"))
    # The rank limit is pushed down and applied within each task before the shuffle.
    rank = F.rank().over(Window.partitionBy("season", "board").orderBy(sort_key))
    return (
        season_stats.select("season", "player_name", inline(array(*entries)))
        .filter(col("score").isNotNull())
        .select("season", "board", "player_name", "score", rank.alias("place"))
        .filter(col("place") <= places)
    )


def award_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, wickets and the in-match rank in both for each player of the match.

    Nulls mean the player did not bat or bowl, which often indicates a misspelt name on the award.
    """
    awards = (
        feed.current_matches(spark, data_dir, "player_of_match", "winner")
        .filter(is_non_empty("player_of_match"))
        .withColumnRenamed("match_number", "match_id")
    )
    group_keys = ["match_id", "player_name"]
    player_roles = explode_player_roles(feed.deliveries(spark, data_dir)).dropna(
        subset=group_keys
    )
    is_winning_team = is_non_empty("winner") & col("team").eqNullSafe(col("winner"))
    player_stats = materialize(
        lookup(tally(player_roles, *group_keys, "team"), awards, "match_id", "inner")
        .groupBy(
            *group_keys, (col("player_name") == col("player_of_match")).alias("awarded")
        )
        .agg(
            F.sum(when(col("balls_faced") > 0, col("runs_scored"))).alias("runs"),
            F.sum(when(col("balls_bowled") > 0, col("wickets"))).alias("wickets"),
            bool_or(is_winning_team).alias("on_winning_side"),
        )
    )

    def rank_by(metric: str) -> Column:
        higher_count = count_if(col(f"rival.{metric}") > col(metric))
        return when(col(metric).isNotNull(), higher_count + 1).cast("int")

    performances = (
        player_stats.select("match_id", struct("runs", "wickets").alias("rival"))
        .join(player_stats.filter("awarded"), "match_id")
        .groupBy("match_id", "runs", "wickets", "on_winning_side")
        .agg(
            rank_by("runs").alias("runs_place"),
            rank_by("wickets").alias("wickets_place"),
        )
    )
    return awards.join(performances, "match_id", "left").select(
        col("match_id").alias("match_number"),
        "player_of_match",
        "runs",
        "runs_place",
        "wickets",
        "wickets_place",
        coalesce("on_winning_side", lit(False)).alias("on_winning_side"),
    )
