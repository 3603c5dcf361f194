"""Read raw tables as streams and run queries until all available data is processed.

Each run processes the files that arrived since the previous run and then stops, so a job can be
triggered on a schedule or on file arrival. The checkpoint is stored in the target table's folder.
"""

from collections.abc import Callable
from contextvars import copy_context
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.mapping import to_ddl
from starmart.session import default_settings
from starmart.sources.schemas import RAW_TABLES
from starmart.storage.batch_tables import AppendTable, KeyedTable

DEFAULT_FILES_PER_BATCH = 2_000

# Late data is always accepted, so state is never evicted and belongs on disk, not on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int | None
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema, oldest files first."""
    # By default, Spark skips files that are over a week older than the newest file it has seen.
    reader = spark.readStream.schema(to_ddl(RAW_TABLES[table_name])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob; using a glob also supports single-file tables.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{table_name}.parquet}}")


def write_stream_to_table(
    table: AppendTable,
    stream_df: DataFrame,
    transform_batch: Callable[
        [DataFrame, str], DataFrame
    ] = lambda batch_df, batch_name: batch_df,
) -> None:
    """Commit each micro-batch of the stream to the table exactly once.

    ``transform_batch`` takes a batch's DataFrame and name and returns the rows to commit. Keyed
    tables use update output mode (changed groups); other tables use append mode (new rows).
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"stream-{batch_id}"
        if table.has(batch_name):
            # An interrupted run already committed this batch; replay it only to update the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_name, transform_batch(batch_df, batch_name))

    caller_context = copy_context()
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: caller_context.run(
                commit_batch, batch_df, batch_id
            )
        )
        .outputMode("update" if isinstance(table, KeyedTable) else "append")
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(availableNow=True)
    )
    # A query copies the session config at startup, so the settings are only needed here.
    with _query_start_lock, default_settings(table.spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
