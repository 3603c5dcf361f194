"""Approximate aggregates using fixed-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from starmart.functions.parsing import iso_date
from starmart.sources import feed
from starmart.storage.scratch import store

# 2^14 registers give a standard error of 0.8% using at most 8 KiB per sketch.
_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_distinct_matchups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct batters and batter-bowler pairs per venue and season, with rollup totals.

    HyperLogLog sketches per venue and season are stored as ``matchup_sketches``. Totals union these
    sketches without rescanning the deliveries; a null means all seasons or all venues.
    """
    balls = feed.deliveries(spark, data_dir).dropna(
        subset=["season", "venue", "striker", "bowler"]
    )
    sketches = balls.groupBy("venue", "season").agg(
        count("*").alias("balls"),
        hll_sketch_agg(xxhash64("striker"), _LOG_REGISTERS).alias("strikers"),
        hll_sketch_agg(xxhash64("striker", "bowler"), _LOG_REGISTERS).alias("matchups"),
    )
    return (
        store(sketches, output_dir, "matchup_sketches")
        .rollup("venue", "season")
        .agg(
            F.sum("balls").alias("balls"),
            hll_sketch_estimate(hll_union_agg("strikers")).alias("strikers"),
            hll_sketch_estimate(hll_union_agg("matchups")).alias("matchups"),
        )
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed arrival delay per batting team, in seconds since the start of the match day.

    The p50, p90 and p99 delays indicate when a day's data is complete enough to rely on. The row
    with a null team covers all teams.
    """
    since_midnight = col("received_at") - iso_date("start_date").cast("timestamp_ntz")
    delay = floor(since_midnight.cast("decimal(20, 6)")).cast("bigint")
    delays = (
        feed.deliveries(spark, data_dir)
        .select("batting_team", delay.alias("delay"))
        .dropna()
    )
    quantiles = percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return delays.rollup("batting_team").agg(
        count("*").alias("row_count"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p90"),
        quantiles[2].alias("p99"),
        F.max("delay").alias("max_delay"),
    )
