"""Linear and logistic models fitted with MLlib, saved as JSON and applied as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, greatest, lit, log1p

from starmart.storage import files

# A value is an outlier if its magnitude exceeds this multiple of its column's geometric mean.
_OUTLIER_THRESHOLD = 10.0


def _downweight_outliers(
    df: DataFrame, columns: Sequence[Column], weight: Column
) -> Column | None:
    """Divide an outlier row's ``weight`` by the fourth power of its ratio to the threshold.

    A row's leverage grows with the square of its values, so more extreme outliers end up with less
    influence, as in Mallows' robust regression. Returns None if ``df`` is empty.
    """
    log_means = (
        F.sum(weight * log1p(F.abs(column))) / F.sum(weight) for column in columns
    )
    geometric_means = df.agg(*map(exp, log_means)).first()
    if geometric_means[0] is None:
        return None
    ratios = (
        F.abs(column) / mean
        for column, mean in zip(columns, geometric_means, strict=True)
    )
    return (
        weight * (_OUTLIER_THRESHOLD / greatest(lit(_OUTLIER_THRESHOLD), *ratios)) ** 4
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model over named ``features``, persisted as ``weights.json`` in ``folder``.

    If ``logistic`` is set, a sigmoid converts the linear predictor to a probability.
    """

    spark: SparkSession
    folder: str
    features: Mapping[str, Column]
    logistic: bool = False

    def fit(
        self,
        training_df: DataFrame,
        label: Column,
        penalty: float,
        weight: Column | None = None,
    ) -> None:
        """Fit with a ridge ``penalty`` and save the coefficients, all zero if there are no rows.

        Every row contributes according to its ``weight``, with outliers downweighted to bound
        their influence.
        """
        intercept = 0.0
        coefficients = [0.0] * len(self.features)
        columns = [*self.features.values(), label.cast("double")]
        sample_weight = _downweight_outliers(
            training_df, columns, lit(1.0) if weight is None else weight
        )
        if sample_weight is not None:
            examples = training_df.select(
                array_to_vector(array(*self.features.values())).alias("features"),
                label.cast("double").alias("label"),
                sample_weight.alias("weight"),
            )
            if self.logistic:
                estimator = LogisticRegression(family="binomial", regParam=penalty)
            else:
                estimator = LinearRegression(solver="normal", regParam=penalty)
            model = estimator.setWeightCol("weight").fit(examples)
            intercept = model.intercept
            coefficients = model.coefficients.toArray().tolist()
        params = {
            "intercept": intercept,
            "weights": dict(zip(self.features, coefficients, strict=True)),
        }
        files.write_json(self.spark, f"{self.folder}/weights.json", params)

    def prediction(self) -> Column:
        """Return a prediction expression built from the saved coefficients."""
        params = files.read_json(self.spark, f"{self.folder}/weights.json")
        terms = (
            feature * params["weights"][name] for name, feature in self.features.items()
        )
        linear_predictor = sum(terms, lit(params["intercept"]))
        return 1 / (1 + exp(-linear_predictor)) if self.logistic else linear_predictor
