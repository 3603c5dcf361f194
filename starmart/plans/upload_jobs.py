"""Entry points that build a warehouse for each upload in the landing area.

All uploads are processed in one plan, with ``upload_id`` in every key, so the number of Spark jobs
does not depend on the number of uploads.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from starmart.functions.keys import DEFAULT_SEASON
from starmart.functions.numbers import null_to_zero
from starmart.operators.joins import lookup
from starmart.plans import dimensions
from starmart.plans.refresh import new_run_id, refresh_star
from starmart.sources import feed, uploads
from starmart.sources.file_formats import MATCHES_CSV
from starmart.sources.inputs import UPLOAD_SCOPE, read_uploaded_inputs
from starmart.storage.scratch import materialize, resolve_output_folder
from starmart.storage.warehouse import Warehouse

_ROW_COUNT_COLUMNS = {
    "venues": "venue_rows",
    "points_table": "points_rows",
    "matches": "match_rows",
    "deliveries": "delivery_rows",
    "players": "player_rows",
    "player_stats": "fact_rows",
}


def venue_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each upload's venue dimension, using its matches if it has no usable stadium list.

    ``origin`` records which source an upload's venues came from; the two are never mixed.
    """
    chunks = uploads.read_latest_chunks(spark, data_dir)
    stadiums = uploads.load_uploaded_stadiums(chunks, output_dir)
    matches = uploads.load_uploaded_csv(chunks, MATCHES_CSV, output_dir)
    venues = dimensions.venue_entries(stadiums, matches, UPLOAD_SCOPE)
    return venues.withColumn("entry_no", col("entry_no").cast("int"))


def warehouse_load_on_arrival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = DEFAULT_SEASON,
    file_format: str = "parquet",
    run_id: str | None = None,
) -> DataFrame:
    """Parse every upload that has all four files and load it into the six warehouse tables.

    Returns one row per upload: ``loaded`` with each table's row count and the total runs and
    wickets, or ``waiting`` with null metrics. Raises ``JobFailedError`` naming any job that fails.
    This is a full rebuild; ``stream_warehouse_load`` loads only the uploads that have changed.
    """
    files = feed.upload_files(spark, data_dir)
    statuses = materialize(uploads.check_readiness(files).select("upload_id", "ready"))
    chunks = uploads.select_chunks(
        files, uploads.get_latest_file_ids(files, statuses.filter("ready"))
    )
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir), file_format)
    refresh_star(
        lambda: read_uploaded_inputs(chunks, f"{warehouse.path}/staging"),
        warehouse,
        season,
        run_id or new_run_id(),
    )
    metrics = _compute_upload_metrics(warehouse)
    is_ready = col("ready")
    return lookup(statuses, metrics, "upload_id").select(
        "upload_id",
        when(is_ready, "loaded").otherwise("waiting").alias("status"),
        *[
            when(is_ready, null_to_zero(name)).alias(name)
            for name in metrics.columns[1:]
        ],
    )


def _compute_upload_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute each table's row count and the fact table's total runs and wickets per upload."""
    table_dfs = [
        warehouse.read(name).withColumn("table", lit(name))
        for name in _ROW_COUNT_COLUMNS
    ]
    selected_cols = ("upload_id", "table", "runs_scored", "wickets")
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            df.select(*[name for name in selected_cols if name in df.columns])
            for df in table_dfs
        ],
    )
    return combined_df.groupBy("upload_id").agg(
        *[
            count_if(col("table") == table).alias(name)
            for table, name in _ROW_COUNT_COLUMNS.items()
        ],
        F.sum("runs_scored").alias("runs_scored"),
        F.sum("wickets").alias("wickets"),
    )
