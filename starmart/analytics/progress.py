"""Over-by-over and ball-by-ball innings progression, using the latest version of each delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp, when

from starmart.functions.cricket import (
    BALLS_PER_INNINGS,
    SCORE_COLUMNS,
    WICKETS_PER_INNINGS,
    in_allotted_overs,
    in_main_innings,
    is_legal,
    is_wicket,
    over_number,
    per_over,
    total_runs,
)
from starmart.functions.numbers import one_if, null_to_zero
from starmart.operators.running import id_blocks, with_running_sums
from starmart.sources import feed
from starmart.storage.scratch import materialize


def _over_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs and wickets per over. At most 50 rows per innings, so windows stay small."""
    return (
        feed.read_innings_balls(
            spark, data_dir, "ball", "runs_off_bat", "extras", "wicket_type"
        )
        .filter(in_main_innings() & in_allotted_overs())
        .groupBy("match_id", "innings", over_number().alias("over_no"))
        .agg(F.sum(total_runs()).alias("runs"), count_if(is_wicket()).alias("wickets"))
    )


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative score and rolling five-over run total after each over of an innings.

    In a chase, ``runs_ahead`` is the lead over the first-innings score after the same over.
    """
    innings_window = Window.partitionBy("match_id", "innings").orderBy("over_no")
    match_window = Window.partitionBy("match_id").orderBy("over_no")
    first_innings_runs = F.sum(when(col("innings") == 1, col("runs"))).over(
        match_window
    )
    runs_ahead = col("total_runs") - col("to_match")
    return (
        _over_scores(spark, data_dir)
        .withColumn("to_match", null_to_zero(first_innings_runs))
        .withColumns(
            {
                "total_runs": F.sum("runs").over(innings_window),
                "total_wickets": F.sum("wickets").over(innings_window),
                "last_five_runs": F.sum("runs").over(
                    innings_window.rangeBetween(-4, 0)
                ),
            }
        )
        .withColumn("runs_ahead", when(col("innings") == 2, runs_ahead))
        .drop("to_match")
    )


def remaining_runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the remaining first-innings runs by over and wickets lost.

    The mean and standard deviation give the run expectancy needed for rain rules and projections.
    """
    innings_window = Window.partitionBy("match_id").orderBy("over_no")
    prior = innings_window.rowsBetween(Window.unboundedPreceding, -1)
    full = innings_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    overs = _over_scores(spark, data_dir).filter(col("innings") == 1)
    states = overs.select(
        "over_no",
        null_to_zero(F.sum("wickets").over(prior)).alias("wickets_lost"),
        (F.sum("runs").over(full) - null_to_zero(F.sum("runs").over(prior))).alias(
            "remaining"
        ),
    )
    return states.groupBy("over_no", "wickets_lost").agg(
        count("*").alias("observations"),
        avg("remaining").alias("mean_remaining"),
        stddev_samp("remaining").alias("sd_remaining"),
    )


def chase_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs needed, balls and wickets left, and required rate after each ball of a chase.

    The target is the first-innings total plus one. Remaining counts are clamped at 0.
    """
    metrics = {
        "runs": total_runs(),
        "legal_balls": one_if(is_legal()),
        "wickets": one_if(is_wicket()),
    }
    balls = feed.read_innings_balls(spark, data_dir, *SCORE_COLUMNS).filter(
        in_main_innings()
    )
    balls = materialize(balls.withColumns(metrics).drop(*SCORE_COLUMNS))
    # Prepend one first-innings summary row so the running sum carries the target to every ball.
    first_innings = balls.filter("innings = 1").groupBy("match_id", "innings")
    targets = first_innings.agg(
        F.min("delivery_id").alias("delivery_id"),
        count("*").alias("first_balls"),
        (F.sum("runs") + 1).alias("target"),
    )
    running_totals = with_running_sums(
        balls.filter("innings = 2").unionByName(targets, allowMissingColumns=True),
        ["match_id"],
        ["innings", *id_blocks("delivery_id")],
        ["delivery_id"],
        {name: null_to_zero(name) for name in (*metrics, "first_balls", "target")},
    )
    states = running_totals.filter("innings = 2 AND first_balls > 0").selectExpr(
        "delivery_id",
        "match_id",
        "target AS target_runs",
        "greatest(target - runs, 0) AS runs_needed",
        f"greatest({BALLS_PER_INNINGS} - legal_balls, 0) AS balls_left",
        f"greatest({WICKETS_PER_INNINGS} - wickets, 0) AS wickets_left",
    )
    return states.withColumn("required_rate", per_over("runs_needed", "balls_left"))
