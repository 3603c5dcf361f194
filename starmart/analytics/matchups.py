"""Batter-bowler matchups and performance against par. Every feed row counts as one ball."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from starmart.functions.cricket import (
    bat_runs,
    has_valid_runs,
    in_allotted_overs,
    in_main_innings,
    is_boundary,
    is_bowler_wicket,
    over_number,
    strike_rate,
)
from starmart.functions.text import is_non_empty
from starmart.operators.joins import BulkLookup, lookup
from starmart.sources import feed


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head stats for each batter-bowler pair.

    Includes the batter's strike rate against all other bowlers as a baseline, to show which
    batters a bowler restricts.
    """
    deliveries = feed.deliveries(spark, data_dir).filter(
        is_non_empty("striker", "bowler")
    )
    is_striker_out = is_bowler_wicket() & (col("player_dismissed") == col("striker"))
    pair_stats = deliveries.groupBy("striker", "bowler").agg(
        count("*").alias("balls"),
        count_distinct("match_id").alias("match_count"),
        F.sum(bat_runs()).alias("runs"),
        count_if(is_boundary()).alias("boundaries"),
        count_if(is_striker_out).alias("dismissals"),
    )
    career_totals = deliveries.groupBy("striker").agg(
        count("*").alias("all_balls"), F.sum(bat_runs()).alias("all_runs")
    )
    baseline = strike_rate(
        col("all_runs") - col("runs"), col("all_balls") - col("balls")
    )
    return lookup(pair_stats, career_totals, "striker").select(
        *pair_stats.columns,
        strike_rate("runs", "balls").alias("strike_rate"),
        baseline.alias("strike_rate_elsewhere"),
    )


def runs_against_par(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batters and bowlers with the average runs per ball for the same venue and over.

    A ``par_index`` of 100 is average; higher is better for batters and lower for bowlers. The index
    controls for high-scoring conditions such as small venues and death overs.
    """
    deliveries = (
        feed.deliveries(spark, data_dir)
        .filter(col("venue").isNotNull() & in_main_innings() & in_allotted_overs())
        .filter(has_valid_runs())
        .withColumn("over_no", over_number())
    )
    par_rates = deliveries.groupBy("venue", "over_no").agg(
        avg("runs_off_bat").alias("par")
    )
    unpivot_expr = (
        "stack(2, striker, 'batting', bowler, 'bowling') AS (player_name, side)"
    )
    return (
        BulkLookup(par_rates, ["venue", "over_no"])
        .attach(deliveries)
        .selectExpr(unpivot_expr, "runs_off_bat", "par")
        .filter(is_non_empty("player_name"))
        .groupBy("player_name", "side")
        .agg(
            count("*").alias("balls"),
            F.sum("runs_off_bat").alias("runs"),
            F.sum("par").alias("par_runs"),
        )
        .withColumn("par_index", strike_rate("runs", "par_runs"))
    )
