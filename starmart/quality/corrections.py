"""Measure how often scorers resend deliveries and which fields they correct."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    first,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from starmart.functions.cricket import total_runs
from starmart.operators.id_sets import IdSet
from starmart.operators.running import with_row_number, with_sliding_window
from starmart.sources import feed
from starmart.storage.scratch import materialize

# Columns compared to detect each type of correction.
_CHANGE_TYPE_COLUMNS = {
    "moved": ("match_id", "season", "start_date", "venue", "innings", "ball"),
    "renamed": ("batting_team", "bowling_team", "striker", "non_striker", "bowler"),
    "rescored": ("runs_off_bat", "extras", "wides", "noballs", "byes", "legbyes"),
    "wicket_changed": ("wicket_type", "player_dismissed"),
}


def _versions(deliveries: DataFrame) -> DataFrame:
    """Return one version per resent delivery and arrival time, flagging changes from the prior one.

    Exact duplicates collapse into one version, with their count in ``sent``.
    """
    change_structs = [
        struct(*columns).alias(name) for name, columns in _CHANGE_TYPE_COLUMNS.items()
    ]
    content = first(struct(*change_structs, total_runs().alias("runs"))).alias(
        "content"
    )
    resent_deliveries = IdSet.repeated(deliveries, "delivery_id").select(deliveries)
    grouped_by_arrival = resent_deliveries.groupBy("delivery_id", "received_at")
    versions = grouped_by_arrival.agg(count("*").alias("sent"), content)
    numbered_versions = with_row_number(
        materialize(versions), ["received_at"], "nth", ["delivery_id"]
    )

    def build_change_flags(window: WindowSpec) -> dict[str, Column]:
        current = col("content")
        previous = lag("content").over(window)
        return {
            name: coalesce(current[name] != previous[name], lit(False))
            for name in _CHANGE_TYPE_COLUMNS
        }

    return with_sliding_window(
        numbered_versions, ["delivery_id"], "nth", 1, build_change_flags
    )


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes between versions of resent deliveries, by their latest season and venue.

    The player fact table counts every row, so ``surplus_rows`` is how many balls it overcounts.
    ``corrected`` and the change type columns count deliveries that ever changed, even if later
    reverted, and ``runs_added`` is the net change in runs. ``slowest_correction_days`` is the
    longest time from a delivery's first arrival to its last change, ignoring unchanged resends.
    It indicates how long a match's statistics can keep changing.
    """
    has_change = greatest(*_CHANGE_TYPE_COLUMNS)
    last_change_date = F.max(when(has_change, col("received_at"))).cast("date")
    resend_stats = (
        _versions(feed.deliveries(spark, data_dir))
        .groupBy("delivery_id")
        .agg(
            F.sum("sent").alias("sent"),
            min_by("content.runs", "nth").alias("first_runs"),
            max_by("content", "nth").alias("last"),
            datediff(last_change_date, F.min("received_at").cast("date")).alias(
                "days_taken"
            ),
            bool_or(has_change).alias("corrected"),
            *[bool_or(name).alias(name) for name in _CHANGE_TYPE_COLUMNS],
        )
        .filter("sent > 1")
    )
    stats_with_venue = resend_stats.select("*", "last.moved.season", "last.moved.venue")
    return stats_with_venue.groupBy("season", "venue").agg(
        expr("count(*) AS resent_balls"),
        expr("sum(sent - 1) AS surplus_rows"),
        *[
            expr(f"count_if({name}) AS {name}")
            for name in ("corrected", *_CHANGE_TYPE_COLUMNS)
        ],
        expr("sum(last.runs - first_runs) AS runs_added"),
        expr("max(days_taken) AS slowest_correction_days"),
    )
