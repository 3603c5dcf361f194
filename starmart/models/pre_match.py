"""Pre-season forecasts.

Each job trains on the seasons that sort before ``season``, saves its model, scores ``season`` with
the saved model, and writes the forecasts and error metrics alongside it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from starmart.functions.cricket import (
    has_valid_runs,
    in_main_innings,
    is_wicket,
    net_runs,
)
from starmart.functions.keys import DEFAULT_SEASON
from starmart.functions.numbers import null_to_zero, sum_columns
from starmart.functions.text import is_non_empty
from starmart.models.additive import AdditiveModel, Term
from starmart.models.evaluation import store_forecasts
from starmart.models.linear import LinearModel
from starmart.sources import feed
from starmart.storage.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    overwrite,
)

# Smoothing prior: each team starts with this many balls at par, about four matches.
_PRIOR_TEAM_BALLS = 2_000


def _compute_match_surpluses(
    deliveries: DataFrame, excluded_matches: DataFrame
) -> DataFrame:
    """Return the ball count and net runs above par (scored minus conceded) per match and team."""
    innings, metrics = materialize_with_metrics(
        deliveries.filter(in_main_innings() & has_valid_runs())
        .groupBy(col("match_id").alias("match_number"), "batting_team", "bowling_team")
        .agg(count("*").alias("balls"), F.sum(net_runs(is_wicket())).alias("runs"))
        .join(excluded_matches, "match_number", "left_anti"),
        expr("coalesce(sum(runs) / sum(balls), 0) AS par"),
    )
    return (
        innings.withColumn("above", col("runs") - col("balls") * metrics["par"])
        .selectExpr(
            "*",
            "stack(2, batting_team, above, bowling_team, -above) AS (team, surplus)",
        )
        .groupBy("match_number", "team")
        .agg(*sum_columns("surplus", "balls"))
    )


def _join_team_stats(
    matches: DataFrame, stats: DataFrame, prefix: str, *keys: str
) -> DataFrame:
    """Add (surplus, balls) structs for team1 and team2 as ``<prefix>1`` and ``<prefix>2``."""
    for side in (1, 2):
        side_stats = stats.select(
            *keys,
            col("team").alias(f"team{side}"),
            struct("surplus", "balls").alias(f"{prefix}{side}"),
        )
        matches = matches.join(side_stats, [*keys, f"team{side}"], "left")
    return matches


def _strength_gap(leave_own_match_out: bool) -> Column:
    """Return team1's strength minus team2's, in net runs per ball."""

    def total(stat: str, side: int) -> Column:
        overall = null_to_zero(f"record{side}.{stat}")
        return (
            overall - null_to_zero(f"own{side}.{stat}")
            if leave_own_match_out
            else overall
        )

    team1, team2 = (
        total("surplus", s) / (total("balls", s) + _PRIOR_TEAM_BALLS) for s in (1, 2)
    )
    return team1 - team2


def match_winner_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Predict team1's win probability for each decided match in a season, given only the teams.

    Team strength is net runs above par per ball across batting and bowling; new teams start at par.
    A logistic regression maps the strength gap to a probability. During training, each match is
    excluded from its own teams' strength to prevent target leakage.
    """
    model_dir = f"{resolve_output_folder(spark, output_dir)}/match_winner_model"
    is_earlier = col("season") < season
    # A delivery can have an earlier season than its match record and must not leak into training.
    holdout = feed.current_matches(spark, data_dir, "season").filter(~is_earlier)
    surpluses = _compute_match_surpluses(
        feed.deliveries(spark, data_dir).filter(is_earlier), holdout
    )
    totals = sum_columns("surplus", "balls")
    team_stats = overwrite(
        surpluses.groupBy("team").agg(*totals), f"{model_dir}/team_records"
    )
    matches = _join_team_stats(
        feed.read_decided_matches(spark, data_dir, "season"), team_stats, "record"
    )
    team1_won = (col("winner") == col("team1")).alias("team1_won")

    train_df = _join_team_stats(
        matches.filter(is_earlier), surpluses, "own", "match_number"
    ).select(team1_won, _strength_gap(leave_own_match_out=True).alias("gap"))
    model = LinearModel(spark, model_dir, {"strength_gap": col("gap")}, logistic=True)
    model.fit(materialize(train_df), col("team1_won"), penalty=0.02)

    forecasts = (
        matches.filter(col("season") == season)
        .withColumn("gap", _strength_gap(leave_own_match_out=False))
        .withColumn("team1_probability", model.prediction())
        .select("match_number", "team1", "team2", team1_won, "team1_probability")
    )
    return store_forecasts(forecasts, model_dir, "team1_won", "team1_probability")


def matchup_runs_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Forecast runs per ball for every batter-bowler matchup in a season.

    The forecast is the overall rate plus a batter effect and a bowler effect, so it also covers
    unseen pairs. Bowlers vary less than batters, so their effects get stronger shrinkage.
    """
    model_dir = f"{resolve_output_folder(spark, output_dir)}/matchup_model"
    matchups = materialize(
        feed.deliveries(spark, data_dir)
        .filter(is_non_empty("striker", "bowler") & has_valid_runs())
        .filter(col("season") <= season)
        .groupBy("striker", "bowler", (col("season") < season).alias("is_earlier"))
        .agg(count("*").alias("balls"), F.sum("runs_off_bat").alias("runs"))
    )
    model = AdditiveModel(
        spark, model_dir, [Term(("striker",), 40), Term(("bowler",), 150)]
    )
    model.fit(matchups.filter("is_earlier"))
    forecasts = model.predict(matchups.filter("NOT is_earlier")).selectExpr(
        "striker",
        "bowler",
        "balls",
        "runs / balls AS actual_rate",
        "least(greatest(rate, 0), 6) AS forecast_rate",
    )
    return store_forecasts(
        forecasts, model_dir, "actual_rate", "forecast_rate", weight="balls"
    )
