"""Quarantine invalid rows instead of dropping them."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

from starmart.session import CONCURRENT_WRITER_SETTINGS, default_settings
from starmart.storage.scratch import resolve_output_folder, overwrite

log = logging.getLogger(__name__)


class QuarantineSplit(NamedTuple):
    """The accepted and quarantined partitions of a table, which together hold every input row."""

    accepted: DataFrame
    quarantined: DataFrame


def store_with_quarantine(
    df: DataFrame, is_invalid: Column, output_dir: str | None, table_name: str
) -> QuarantineSplit:
    """Write rows to the ``quarantined=false`` and ``quarantined=true`` partitions in one pass.

    Each task writes both partitions concurrently, which avoids buffering and sorting its rows.
    """
    path = f"{resolve_output_folder(df.sparkSession, output_dir)}/{table_name}"
    observation = Observation()
    flagged_df = df.withColumn("quarantined", is_invalid.eqNullSafe(True))
    observed_df = flagged_df.observe(
        observation, expr("count_if(quarantined) AS bad_rows")
    )
    with default_settings(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
        stored_df = overwrite(observed_df, path, "quarantined")
    if invalid_count := observation.get["bad_rows"]:
        log.warning("%d rows are set aside in %s/quarantined=true", invalid_count, path)
    return QuarantineSplit(
        accepted=stored_df.filter("NOT quarantined").drop("quarantined"),
        quarantined=stored_df.filter("quarantined").drop("quarantined"),
    )
