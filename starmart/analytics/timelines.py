"""Batting time series, computed to scale to careers of any length."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lag,
    row_number,
    unix_date,
    when,
)

from starmart.functions.cricket import bat_runs, has_valid_runs, strike_rate
from starmart.functions.numbers import null_to_zero, sum_columns
from starmart.functions.parsing import iso_date
from starmart.functions.text import is_non_empty
from starmart.operators.joins import lookup
from starmart.operators.running import (
    id_blocks,
    with_row_number,
    with_running_sums,
    with_sliding_window,
)
from starmart.sources import feed
from starmart.storage.scratch import materialize

# Holder kind -> (column identifying the holder, milestone interval in runs).
_MILESTONES = {"player": ("striker", 250), "team": ("batting_team", 1000)}

_HOLDER_KEYS = ["holder_kind", "holder", "step"]

# Groups a holder's deliveries by day and delivery id block.
_BLOCK_KEYS = [*_HOLDER_KEYS, "reached_on", "block"]


def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's pre-match form over the previous five matches and thirty days.

    The current match is excluded, so the metrics can be used as forecast features without leakage.
    """
    innings = materialize(
        feed.deliveries(spark, data_dir)
        .filter(col("match_id").isNotNull())
        .groupBy("match_id", "striker")
        .agg(
            F.sum(bat_runs()).alias("runs"),
            count("*").alias("balls"),
            F.min(iso_date("start_date")).alias("day"),
        )
    )
    match_dates = (
        innings.groupBy("match_id").agg(F.min("day").alias("match_day")).dropna()
    )
    dated = lookup(
        innings.filter(col("striker").isNotNull()), match_dates, "match_id", "inner"
    )
    numbered = with_row_number(
        dated.drop("day"), ["match_day", "match_id"], "position", ["striker"]
    )

    def build_form_metrics(window: WindowSpec) -> dict[str, Column]:
        last_five = window.rowsBetween(-5, -1)
        runs = F.sum("runs").over(last_five)
        balls = F.sum("balls").over(last_five)
        return {
            "last_five_mean": avg("runs").over(last_five),
            "last_five_strike_rate": strike_rate(runs, balls),
            "days_since_last": datediff("match_day", lag("match_day").over(window)),
        }

    # Aggregating to one row per day first bounds the size of each window partition.
    daily_window = Window.partitionBy("striker").orderBy(unix_date("match_day"))
    last_30_days = daily_window.rangeBetween(-30, -1)
    recent_runs = (
        numbered.groupBy("striker", "match_day")
        .agg(F.sum("runs").alias("runs"))
        .select(
            "striker",
            "match_day",
            null_to_zero(F.sum("runs").over(last_30_days)).alias("recent"),
        )
    )
    form_metrics = with_sliding_window(
        numbered, ["striker"], "position", 5, build_form_metrics
    )
    return form_metrics.join(recent_runs, ["striker", "match_day"]).select(
        "striker",
        "match_id",
        "match_day",
        "runs",
        "last_five_mean",
        "last_five_strike_rate",
        "days_since_last",
        col("recent").alias("runs_last_30_days"),
    )


def _find_milestone_blocks(holder_balls: DataFrame) -> DataFrame:
    """Return the blocks that cross a milestone, with the cumulative runs and balls before each."""
    block_totals = holder_balls.groupBy(*_BLOCK_KEYS).agg(
        F.min("outer_block").alias("outer_block"),
        count("*").alias("balls"),
        *sum_columns("runs"),
    )
    running_totals = with_running_sums(
        materialize(block_totals).filter("reached_on IS NOT NULL"),
        _HOLDER_KEYS,
        ["reached_on", "outer_block"],
        ["block"],
        {"all_runs": col("runs"), "all_balls": col("balls")},
    )
    return running_totals.filter("all_runs % step < runs").selectExpr(
        *_BLOCK_KEYS,
        "all_runs - runs AS runs_before",
        "all_balls - balls AS balls_before",
    )


def run_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ball on which each batter passed every 250 career runs, and each team every 1000.

    Deliveries are deduplicated to the latest version received and ordered by date and id. Extras
    and invalid run values count as zero, so no ball crosses two milestones. Runs are pre-aggregated
    by day and id block, and per-ball totals are computed only for blocks that cross a milestone.
    """
    balls = materialize(
        feed.current_balls(
            spark, data_dir, "start_date", "striker", "batting_team", "runs_off_bat"
        )
    )
    stack_args = ", ".join(
        f"'{kind}', {column}, {step}" for kind, (column, step) in _MILESTONES.items()
    )
    outer_block, block = id_blocks("delivery_id")
    holder_balls = (
        balls.withColumns(
            {
                "reached_on": iso_date("start_date"),
                "runs": when(has_valid_runs(), col("runs_off_bat")).otherwise(0),
                "outer_block": outer_block,
                "block": block,
            }
        )
        .selectExpr(
            "*",
            f"stack({len(_MILESTONES)}, {stack_args}) AS (holder_kind, holder, step)",
        )
        .filter(is_non_empty("holder"))
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("delivery_id")
    totals = holder_balls.join(
        materialize(_find_milestone_blocks(holder_balls)), _BLOCK_KEYS
    ).withColumns(
        {
            "total": col("runs_before") + F.sum("runs").over(block_window),
            "balls_taken": col("balls_before") + row_number().over(block_window),
        }
    )
    return totals.filter("total % step < runs").selectExpr(
        "holder_kind",
        "holder",
        "total - total % step AS milestone",
        "delivery_id",
        "reached_on",
        "balls_taken",
    )
