"""Persist forecasts along with their error metrics."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.storage import files
from starmart.storage.scratch import overwrite

log = logging.getLogger(__name__)


def store_forecasts(
    forecasts: DataFrame,
    folder: str,
    label_column: str,
    prediction_column: str,
    weight: str | None = None,
) -> DataFrame:
    """Write ``forecasts`` to ``folder``, with their count, MSE and mean error in ``error.json``."""
    sample_weight = col(weight) if weight else lit(1)
    error = col(prediction_column) - col(label_column).cast("double")
    metrics = Observation()
    observed = forecasts.observe(
        metrics,
        count("*").alias("forecasts"),
        (F.sum(sample_weight * error * error) / F.sum(sample_weight)).alias(
            "mean_squared_error"
        ),
        (F.sum(sample_weight * error) / F.sum(sample_weight)).alias("mean_error"),
    )
    stored = overwrite(observed, f"{folder}/forecasts")
    files.write_json(stored.sparkSession, f"{folder}/error.json", metrics.get)
    log.info("%s against %s: %s", prediction_column, label_column, metrics.get)
    return stored
