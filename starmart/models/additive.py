"""Additive model of runs per ball: a global mean plus player, phase or matchup effects.

Each key value has its own parameter, so the model is stored as tables and applied with joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.functions.numbers import null_to_zero
from starmart.storage import files
from starmart.storage.scratch import overwrite


class Term(NamedTuple):
    """One effect per value of ``keys``, shrunk toward zero by the pseudo-count ``prior_balls``."""

    keys: tuple[str, ...]
    prior_balls: float


@dataclass(frozen=True)
class AdditiveModel:
    """A global mean and an effects table for each of ``terms``, persisted in ``folder``."""

    spark: SparkSession
    folder: str
    terms: Sequence[Term]

    def fit(self, training_df: DataFrame) -> None:
        """Fit on ``balls`` and ``runs``, fitting each term to the residuals of earlier terms."""
        mean = training_df.agg(null_to_zero(F.sum("runs") / F.sum("balls"))).first()[0]
        files.write_json(self.spark, f"{self.folder}/mean.json", mean)
        fitted = training_df.withColumn("rate", lit(mean))
        residual_sum = F.sum(col("runs") - col("rate") * col("balls"))
        for term in self.terms:
            effect = residual_sum / (F.sum("balls") + term.prior_balls)
            overwrite(
                fitted.groupBy(*term.keys).agg(effect.alias("effect")),
                self._table(term),
            )
            fitted = self._add(term, fitted)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``rate`` predicted by the saved model; unseen keys get an effect of zero."""
        mean = files.read_json(self.spark, f"{self.folder}/mean.json")
        df = df.withColumn("rate", lit(mean))
        for term in self.terms:
            df = self._add(term, df)
        return df

    def effects(self, term: Term) -> DataFrame:
        """Read the saved ``effect`` for each value of the term's keys."""
        return self.spark.read.parquet(self._table(term))

    def _add(self, term: Term, df: DataFrame) -> DataFrame:
        schema = df.select(*term.keys, col("rate").alias("effect")).schema
        effects = self.spark.read.schema(schema).parquet(self._table(term))
        joined = df.join(effects, list(term.keys), "left")
        return joined.withColumn("rate", col("rate") + null_to_zero("effect")).drop(
            "effect"
        )

    def _table(self, term: Term) -> str:
        return f"{self.folder}/{'_'.join(term.keys)}_effects"
