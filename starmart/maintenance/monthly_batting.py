"""Batting totals partitioned by month of play."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, substring, when

from starmart.functions.cricket import bat_runs
from starmart.functions.numbers import sum_columns
from starmart.functions.parsing import iso_date
from starmart.operators.id_sets import IdSet
from starmart.operators.versions import get_latest_per_id
from starmart.sources import feed
from starmart.sources.loads import split_by_received_at
from starmart.storage.scratch import materialize, resolve_output_folder, overwrite

UNKNOWN_MONTH = "unknown"


def with_play_month(deliveries: DataFrame) -> DataFrame:
    """Add ``play_month`` as ``yyyy-MM``, or ``unknown`` if the date is missing or invalid."""
    month = when(iso_date("start_date").isNotNull(), substring("start_date", 1, 7))
    return deliveries.withColumn("play_month", month.otherwise(UNKNOWN_MONTH))


def monthly_totals(versions: DataFrame) -> DataFrame:
    """Aggregate balls and runs by month and striker, using the latest version of each delivery."""
    columns = ["play_month", "striker", "runs_off_bat"]
    return (
        get_latest_per_id(versions, "delivery_id", "received_at", columns)
        .filter(col("striker").isNotNull())
        .groupBy("striker", "play_month")
        .agg(count("*").alias("balls"), F.sum(bat_runs()).alias("runs"))
        .hint("rebalance", "play_month")
    )


def find_affected_months(history: DataFrame, updates: DataFrame) -> list[str]:
    """Return the months containing any version of a delivery in ``updates``.

    The number of distinct months is small, so they are safe to collect to the driver.
    """
    versions = IdSet.of(updates, "delivery_id").select(history)
    return sorted(
        month for (month,) in versions.select("play_month").distinct().collect()
    )


def overwrite_month_partitions(
    history: DataFrame, months: Sequence[str], path: str
) -> None:
    """Overwrite the partitions for the given months, leaving all other partitions untouched."""
    if not months:
        return
    in_months = col("play_month").isin(*months)
    versions = IdSet.of(history.filter(in_months), "delivery_id").select(history)
    totals = monthly_totals(versions).filter(in_months)

    observation = Observation()
    writer = totals.observe(
        observation, collect_set("play_month").alias("months")
    ).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "play_month"
    )
    # Dynamic overwrite skips months left with no rows after corrections, so clear them explicitly.
    for month in set(months) - set(observation.get["months"]):
        overwrite(totals.drop("play_month").limit(0), f"{path}/play_month={month}")


def monthly_batting_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Write ``monthly_batting`` as of ``cutoff``, then backfill the months affected by later rows.

    A correction can move a delivery to another month, so both its old and new months are rebuilt.
    Returns one row per month with a ``rebuilt`` flag, the runs before the backfill, and the
    strikers, balls and runs after it.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/monthly_batting"
    deliveries = feed.deliveries(spark, data_dir)
    history = with_play_month(deliveries)
    initial_rows, updates = split_by_received_at(history, cutoff)
    initial_totals = overwrite(monthly_totals(initial_rows), path, "play_month")
    totals_before = materialize(
        initial_totals.groupBy("play_month").agg(F.sum("runs").alias("runs_before"))
    )

    affected_months = find_affected_months(history, updates)
    overwrite_month_partitions(history, affected_months, path)

    totals_after = (
        spark.read.schema(initial_totals.schema)
        .parquet(path)
        .groupBy("play_month")
        .agg(count("*").alias("strikers"), *sum_columns("balls", "runs"))
    )
    all_months = with_play_month(deliveries.select("start_date").distinct()).select(
        "play_month"
    )
    return (
        all_months.distinct()
        .withColumn("rebuilt", col("play_month").isin(*affected_months))
        .join(totals_before, "play_month", "left")
        .join(totals_after, "play_month", "left")
        .fillna(0)
    )
