"""Decide when to trigger an upload's warehouse load as its files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    format_string,
    raise_error,
    size,
    when,
)

from starmart.operators.joins import lookup
from starmart.operators.mapping import Schema
from starmart.sources.file_formats import REQUIRED_PATHS
from starmart.storage.batch_tables import AppendTable
from starmart.storage.scratch import resolve_output_folder
from starmart.streaming.runner import read_table_stream, write_stream_to_table

_ARRIVAL_SCHEMA: Schema = {
    "file_id": "bigint",
    "upload_id": "bigint",
    "file_path": "string",
}
UPLOAD_DECISIONS: Schema = {
    **_ARRIVAL_SCHEMA,
    "files_present": "int",
    "decision": "string",
}


def with_trigger_decision(arrivals_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``files_present`` and ``decision`` to new arrivals, given the previously logged files.

    An arrival with a lower ID than a logged file of the same upload raises an error, because it
    would change decisions that have already been acted on.
    """
    file_id = col("file_id")
    path = col("file_path")
    first_ids = array(
        *[
            F.min(when(path == required_path, file_id))
            for required_path in REQUIRED_PATHS
        ]
    )
    logged_df = history_df.select(*_ARRIVAL_SCHEMA, file_id.alias("logged_id"))
    all_files_df = arrivals_df.select(*_ARRIVAL_SCHEMA).unionByName(
        logged_df, allowMissingColumns=True
    )
    uploads_df = all_files_df.groupBy("upload_id").agg(
        first_ids.alias("first_ids"), F.max("logged_id").alias("last_logged_id")
    )
    out_of_order_error = raise_error(
        format_string("file %d arrived out of order", file_id)
    )
    decision = (
        when(file_id < col("last_logged_id"), out_of_order_error)
        .when(col("files_present") < len(REQUIRED_PATHS), "wait")
        .when(file_id == array_max("first_ids"), "start")
        .otherwise("rerun")
    )
    return (
        lookup(arrivals_df, uploads_df, "upload_id")
        .withColumn(
            "files_present",
            size(F.filter("first_ids", lambda first_id: first_id <= file_id)),
        )
        .withColumn("decision", decision)
    )


def stream_upload_trigger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log a decision for every incoming file in ``upload_decisions``: wait, start or rerun.

    An upload starts once, when the last of its four required files arrives; any later file triggers
    a rerun. The log also tracks which files the job has processed. Arrivals are processed in
    ``file_id`` order, and a batch that violates an upload's order fails the job without being
    logged. Set ``files_per_batch`` only if the source table's files are in that order.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/upload_decisions"
    decision_log = AppendTable(spark, path, UPLOAD_DECISIONS, cluster_by="upload_id")
    stream_df = read_table_stream(
        spark, data_dir, "upload_files", files_per_batch
    ).select(*_ARRIVAL_SCHEMA)
    write_stream_to_table(
        decision_log,
        stream_df,
        lambda batch_df, batch_name: with_trigger_decision(
            batch_df, decision_log.read_around(batch_df)
        ),
    )
    return decision_log.read().drop("file_path")
