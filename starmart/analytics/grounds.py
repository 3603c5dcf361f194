"""Scoring statistics by venue, using the venue from each match's latest record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile, when

from starmart.functions.cricket import per_over, total_runs
from starmart.operators.joins import lookup
from starmart.operators.versions import get_latest_per_key
from starmart.sources import feed

_UNKNOWN_LOCATION = "Unknown"


def _match_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.current_matches(spark, data_dir, "venue").toDF("match_id", "venue")


def venue_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of first-innings totals and successful-chase stats per venue.

    Deliveries are deduplicated to their latest version. Quartiles are computed from a count per
    distinct total, so the aggregation state stays small even for venues with many matches.
    """
    innings = col("innings")
    totals = (
        feed.read_innings_balls(spark, data_dir, "runs_off_bat", "extras")
        .groupBy("match_id")
        .agg(
            F.sum(when(innings == 1, total_runs())).alias("first_total"),
            F.sum(when(innings == 2, total_runs())).alias("second_total"),
        )
    )
    totals_with_venue = totals.join(_match_venues(spark, data_dir), "match_id")
    quartiles = percentile("first_total", [0.25, 0.5, 0.75])
    chased_total = when(col("second_total") > col("first_total"), col("first_total"))
    return (
        totals_with_venue.dropna(subset=["venue", "first_total"])
        .groupBy("venue")
        .agg(
            count("*").alias("match_count"),
            quartiles[0].alias("lower_quartile"),
            quartiles[1].alias("median_total"),
            quartiles[2].alias("upper_quartile"),
            count(chased_total).alias("chased"),
            F.max(chased_total).alias("highest_chased"),
        )
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scoring by venue, state and country, with a grand total.

    Unmatched locations default to ``Unknown``, so every level accounts for every row.
    """
    match_stats = (
        feed.deliveries(spark, data_dir)
        .groupBy("match_id")
        .agg(
            count("*").alias("balls"),
            F.sum(total_runs()).alias("runs"),
            count_if(col("runs_off_bat") == 6).alias("sixes"),
        )
    )
    stadiums = feed.stadiums(spark, data_dir)
    locations = get_latest_per_key(
        stadiums, ["venue"], "entry_no", ["state", "country"]
    )
    stats_with_venue = match_stats.join(
        _match_venues(spark, data_dir), "match_id", "left"
    )
    hierarchy = ["country", "state", "venue"]
    geo_level = (
        when(col("venue").isNotNull(), "venue")
        .when(col("state").isNotNull(), "state")
        .when(col("country").isNotNull(), "country")
        .otherwise("all")
    )
    return (
        lookup(stats_with_venue, locations, "venue")
        .fillna(_UNKNOWN_LOCATION, hierarchy)
        .rollup(*hierarchy)
        .agg(
            F.sum("balls").alias("balls"),
            count("match_id").alias("match_count"),
            F.sum("runs").alias("runs"),
            F.sum("sixes").alias("sixes"),
        )
        .select(
            geo_level.alias("geo_level"),
            "*",
            per_over("runs", "balls").alias("run_rate"),
        )
    )
