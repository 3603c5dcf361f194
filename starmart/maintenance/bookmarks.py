"""Incremental, exactly-once loading of delivery files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, year

from starmart.functions.cricket import bat_runs
from starmart.functions.parsing import iso_date
from starmart.operators.mapping import Schema
from starmart.sources.schemas import RAW_DELIVERIES
from starmart.storage.batch_tables import AppendTable
from starmart.storage.scratch import resolve_output_folder
from starmart.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    write_stream_to_table,
)

LOADED_DELIVERIES_SCHEMA: Schema = {
    **RAW_DELIVERIES,
    "start_date": "date",
    "load_year": "int",
}


def bookmarked_delivery_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Append delivery files not committed by a previous run to ``loaded_deliveries``.

    Dates are parsed during the load. The file stream's checkpoint acts as the bookmark and only
    advances after a batch is committed, so the job can be safely stopped and rerun at any point.
    Returns summary statistics for the whole table by load year and season.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/loaded_deliveries"
    table = AppendTable(spark, path, LOADED_DELIVERIES_SCHEMA, cluster_by="delivery_id")
    parsed_stream = read_table_stream(
        spark, data_dir, "raw_deliveries", files_per_batch
    ).withColumns(
        {"start_date": iso_date("start_date"), "load_year": year("received_at")}
    )
    write_stream_to_table(table, parsed_stream)
    return (
        table.read()
        .groupBy("load_year", "season")
        .agg(
            count("*").alias("row_count"),
            count_if(col("start_date").isNull()).alias("undated_rows"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
            count_distinct("match_id").alias("match_count"),
            F.sum(bat_runs()).alias("runs"),
        )
    )
