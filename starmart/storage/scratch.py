"""Write intermediate and output tables to storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starmart.storage import files

# Folders created so far in the innermost ``discarding_intermediates`` block, if any.
_intermediate_folders: ContextVar[list[str]] = ContextVar("intermediate_folders")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark)}/starmart-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def new_intermediate_folder(spark: SparkSession) -> str:
    """Like ``new_scratch_folder``, for data that can be deleted once the job's result is used."""
    folder = new_scratch_folder(spark)
    _intermediate_folders.get([]).append(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new scratch folder."""
    return output_dir.rstrip("/") if output_dir else new_scratch_folder(spark)


def overwrite(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, output_dir: str | None, table_name: str) -> DataFrame:
    """Write a table to the job's output folder and return a DataFrame that reads from it."""
    return overwrite(
        rows, f"{resolve_output_folder(rows.sparkSession, output_dir)}/{table_name}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the result if and only if it is small.
    """
    return overwrite(rows, new_intermediate_folder(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute named aggregates in the same pass."""
    observation = Observation()
    return materialize(rows.observe(observation, *metrics)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, expr("count(*) AS row_count")
    )
    return materialized_df, metrics["row_count"]


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate folders created by the block, including by its threads.

    Results that have not been stored or collected by then become unreadable. Concurrent jobs
    outside the block keep their folders.
    """
    folders: list[str] = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            files.remove(spark, folder)
