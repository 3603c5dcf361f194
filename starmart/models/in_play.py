"""In-play match forecasts.

Each job trains on the seasons that sort before ``season``, saves its model, scores ``season`` with
the saved model, and writes the forecasts and error metrics alongside it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
)

from starmart.analytics.progress import chase_state
from starmart.functions.cricket import (
    BALLS_PER_INNINGS,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
    is_decided,
    is_wicket,
    total_runs,
)
from starmart.functions.keys import DEFAULT_SEASON
from starmart.functions.numbers import null_to_zero, sum_if
from starmart.models.evaluation import store_forecasts
from starmart.models.linear import LinearModel
from starmart.operators.joins import BulkLookup
from starmart.sources import feed
from starmart.storage.scratch import materialize, resolve_output_folder


def _chase_features() -> dict[str, Column]:
    """Build features comparing required and achievable runs on a variance-stabilizing sqrt scale.

    Achievable runs grow with the balls remaining, initially at 1.25 runs per ball, and saturate at
    45 runs per wicket in hand, similar to Duckworth-Lewis resources.
    """
    runs_needed = col("runs_needed")
    balls_left = col("balls_left")
    max_runs = 45 * col("wickets_left")
    sqrt_achievable = sqrt(
        null_to_zero(max_runs * (1 - exp(try_divide(-1.25 * balls_left, max_runs))))
    )
    runs_scored = col("target_runs") - runs_needed
    # Smooth with a prior of ten average overs so the first few balls do not dominate the run rate.
    run_rate = (runs_scored + 50) / (BALLS_PER_INNINGS - balls_left + 60)
    return {
        "reach": sqrt_achievable,
        "reach_over_need": sqrt_achievable - sqrt(runs_needed),
        "pace": (run_rate - 1) * sqrt_achievable,
    }


def chase_win_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Predict the chasing side's win probability after each ball of a season's decided matches.

    Fits a logistic regression on ``chase_state``, which has no leakage from later balls. All chases
    from earlier seasons are used for training, each with its weight capped at one full innings.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/chase_model"
    matches = feed.current_matches(
        spark, data_dir, "season", "team1", "team2", "winner"
    )
    outcomes = matches.filter(is_decided() & (col("season") <= season)).selectExpr(
        "match_number AS match_id", "season", "winner <=> team2 AS chase_won"
    )
    states = chase_state(spark, data_dir).drop("required_rate")
    states = materialize(BulkLookup(outcomes, ["match_id"]).attach(states, "inner"))

    model = LinearModel(spark, folder, _chase_features(), logistic=True)
    history = states.filter(col("season") < season)
    training_df = BulkLookup(history.groupBy("match_id").count(), ["match_id"]).attach(
        history
    )
    weight = least(lit(1.0), BALLS_PER_INNINGS / col("count"))
    model.fit(training_df, col("chase_won"), penalty=0.001, weight=weight)
    forecasts = states.filter(col("season") == season).select(
        "delivery_id",
        "match_id",
        "chase_won",
        model.prediction().alias("win_probability"),
    )
    return store_forecasts(forecasts, folder, "chase_won", "win_probability")


def first_innings_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Forecast first-innings totals from the first 25 overs, for innings that lasted longer.

    A linear regression predicts the remaining runs from the scoring so far and wickets in hand.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/first_innings_model"
    balls = feed.read_innings_balls(
        spark, data_dir, "season", "ball", "runs_off_bat", "extras", "wicket_type"
    )
    halfway = OVERS_PER_INNINGS // 2
    in_first_half = col("ball") < halfway
    innings = materialize(
        balls.filter((col("innings") == 1) & col("ball").isNotNull())
        .groupBy("match_id")
        .agg(
            bool_or(col("season") < season).alias("is_earlier"),
            bool_or(col("season") == season).alias("is_of_season"),
            (bool_or(in_first_half) & bool_or(~in_first_half)).alias("has_both_halves"),
            sum_if(in_first_half, total_runs()).alias("halfway_runs"),
            F.sum(total_runs()).alias("final_runs"),
            sum_if(in_first_half & (col("ball") >= halfway - 10), total_runs()).alias(
                "last_ten"
            ),
            count_if(in_first_half & is_wicket()).alias("wickets"),
        )
        .filter("has_both_halves")
    )
    wickets_lost = least("wickets", lit(WICKETS_PER_INNINGS)).cast("double")
    features = {
        "runs_times_wickets_in_hand": col("halfway_runs")
        * (WICKETS_PER_INNINGS - wickets_lost),
        "last_ten_overs_times_wickets_in_hand": col("last_ten")
        * (WICKETS_PER_INNINGS - wickets_lost),
        "wickets_lost": wickets_lost,
        "wickets_lost_squared": wickets_lost * wickets_lost,
    }
    model = LinearModel(spark, folder, features)
    remaining_runs = col("final_runs") - col("halfway_runs")
    model.fit(innings.filter("is_earlier"), remaining_runs, penalty=0.5)

    forecast = col("halfway_runs") + greatest(model.prediction(), lit(0.0))
    forecasts = innings.filter(col("is_of_season") & ~col("is_earlier")).select(
        "match_id", "halfway_runs", "final_runs", forecast.alias("forecast_runs")
    )
    return store_forecasts(forecasts, folder, "final_runs", "forecast_runs")


def chase_forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
) -> DataFrame:
    """Check calibration by comparing predicted win probabilities with observed win rates.

    Returns one row per 0.1-wide bin of ``chase_win_probability``. A large gap between
    ``share_won`` and ``mean_probability`` over many matches indicates poor calibration.
    """
    forecasts = chase_win_probability(spark, data_dir, output_dir, season)
    probability_bin = expr(
        "least(floor(win_probability * 10), 9) / 10 AS probability_from"
    )
    return forecasts.groupBy(probability_bin).agg(
        count("*").alias("balls"),
        count_distinct("match_id").alias("match_count"),
        avg("win_probability").alias("mean_probability"),
        avg(col("chase_won").cast("int")).alias("share_won"),
    )
