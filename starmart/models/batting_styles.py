"""Batter similarity and clustering by share of dot balls, singles, twos, fours and sixes."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count_if, lit, struct

from starmart.functions.cricket import has_valid_runs
from starmart.functions.text import is_non_empty
from starmart.operators.mapping import create_small_df
from starmart.operators.neighbours import nearest_neighbours
from starmart.sources import feed
from starmart.storage.scratch import materialize, store

# Maps each share column to the runs_off_bat value it counts.
_RUNS_BY_SHARE_COLUMN = {
    "dot_share": 0,
    "single_share": 1,
    "two_share": 2,
    "four_share": 4,
    "six_share": 6,
}
_STYLE_SHARES = ("dot_share", "four_share", "six_share")


def batting_profiles(
    deliveries: DataFrame, share_columns: Sequence[str], min_balls: int
) -> DataFrame:
    """Return ``balls`` and the given shares per ``batter`` who faced at least ``min_balls``."""
    balls, runs = F.count("*"), col("runs_off_bat")
    return (
        deliveries.filter(is_non_empty("striker") & has_valid_runs())
        .groupBy(col("striker").alias("batter"))
        .agg(
            balls.alias("balls"),
            *[
                (count_if(runs == _RUNS_BY_SHARE_COLUMN[name]) / balls).alias(name)
                for name in share_columns
            ],
        )
        .filter(col("balls") >= min_balls)
    )


def similar_batters(
    spark: SparkSession, data_dir: str, count: int = 5, min_balls: int = 60
) -> DataFrame:
    """Find each qualifying batter's ``count`` nearest neighbours by scoring profile.

    Useful for scouting replacements. The search is approximate, but each reported ``distance``
    between two profiles is exact.
    """
    profiles = batting_profiles(
        feed.deliveries(spark, data_dir), list(_RUNS_BY_SHARE_COLUMN), min_balls
    )
    features = profiles.select(col("batter").alias("id"), *_RUNS_BY_SHARE_COLUMN)
    return nearest_neighbours(features, count).withColumnRenamed("id", "batter")


def _fit_centroids(points: DataFrame, count: int) -> list[list[float]]:
    """Return the k-means centroids, or the distinct points if there are at most ``count``."""
    distinct_points = points.distinct().take(count + 1)
    if len(distinct_points) <= count:
        return [list(point) for point in distinct_points]
    vectors = points.select(array_to_vector(array(*points.columns)).alias("features"))
    model = KMeans(k=count, seed=0, tol=5e-4, maxIter=100).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def batting_style_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    styles: int = 5,
    min_balls: int = 60,
) -> DataFrame:
    """Cluster qualifying batters into styles by their shares of dot balls, fours and sixes.

    The k-means centroids are written to ``style_centres``, and each batter is assigned to the
    nearest one. Style IDs follow descending dot-ball share, so the most defensive comes first.
    """
    deliveries = feed.deliveries(spark, data_dir)
    profiles = materialize(batting_profiles(deliveries, _STYLE_SHARES, min_balls))
    sorted_centroids = sorted(
        _fit_centroids(profiles.select(*_STYLE_SHARES), styles), reverse=True
    )
    if not sorted_centroids:
        return profiles.withColumn("style_id", lit(0))

    centroid_rows = [
        {"style_id": style_id, **dict(zip(_STYLE_SHARES, centroid, strict=True))}
        for style_id, centroid in enumerate(sorted_centroids)
    ]
    schema = {"style_id": "int", **dict.fromkeys(_STYLE_SHARES, "double")}
    store(create_small_df(spark, centroid_rows, schema), output_dir, "style_centres")

    distances = [
        struct(
            sum((col(share) - centroid[share]) ** 2 for share in _STYLE_SHARES).alias(
                "distance"
            ),
            lit(centroid["style_id"]).alias("style_id"),
        )
        for centroid in centroid_rows
    ]
    return profiles.withColumn("style_id", array_min(array(*distances))["style_id"])
