"""Check batter nearest neighbours and style clusters against exact distances."""

from collections import defaultdict

import numpy as np
import pytest

from starmart.definitions import sql_definition
from starmart.models.batting_styles import batting_style_clusters, similar_batters
from tests.support.results import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.tables import make_ball, write_tables


@pytest.mark.parametrize(
    "any_dir", ["large_dir", "messy_dir", "empty_dir"], indirect=True
)
@pytest.mark.side_by_side
def test_top_5_neighbour_recall_is_at_least_90_percent(spark, any_dir):
    _, profiles = run_sql(any_dir, sql_definition("batting_profiles"))
    batter_index = {profile[0]: n for n, profile in enumerate(profiles)}
    features = np.array([profile[2:] for profile in profiles])
    neighbours_by_batter = defaultdict(list)
    for batter, *neighbour in collect_sorted_rows(similar_batters(spark, any_dir)):
        neighbours_by_batter[batter].append(neighbour)

    assert neighbours_by_batter.keys() == batter_index.keys()
    hits = 0
    for batter, rows in neighbours_by_batter.items():
        ranks, names, distances = zip(*rows, strict=True)
        exact_distances = np.linalg.norm(
            features - features[batter_index[batter]], axis=1
        )
        assert ranks == (1, 2, 3, 4, 5) and len({batter, *names}) == 6
        assert list(distances) == sorted(distances)
        assert distances == pytest.approx(
            [exact_distances[batter_index[name]] for name in names], abs=1e-12
        )
        hits += sum(
            distance <= np.sort(exact_distances)[5] + 1e-9 for distance in distances
        )
    assert hits >= 0.9 * 5 * len(neighbours_by_batter)


def test_clusters_are_compact_and_ordered_by_descending_dot_share(
    spark, small_dir, tmp_path
):
    clustered_rows = batting_style_clusters(spark, small_dir, str(tmp_path)).collect()
    columns = "batter, balls, dot_share, four_share, six_share"
    profiles_sql = sql_definition("batting_profiles")
    _, expected = run_sql(small_dir, f"SELECT {columns} FROM ({profiles_sql})")
    assert_same_rows([row[:5] for row in clustered_rows], expected)

    features = np.array([row[2:5] for row in clustered_rows])
    labels = np.array([row[5] for row in clustered_rows])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * features.var(
        axis=0
    ).sum() * len(features)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)
    stored_centroids = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/style_centres")
    )
    assert np.array(stored_centroids)[:, 1:] == pytest.approx(centroids, abs=0.005)


@pytest.mark.parametrize("batters", [0, 1, 3])
def test_handles_fewer_batters_than_neighbours_or_clusters(spark, tmp_path, batters):
    balls = [
        make_ball(n, striker=f"Batter {n // 60}") for n in range(60 * batters + 59)
    ]
    data_dir = write_tables(tmp_path, raw_deliveries=balls)
    assert similar_batters(spark, data_dir).count() == batters * (batters - 1)
    assert (
        collect_sorted_rows(batting_style_clusters(spark, data_dir), "style_id")
        == [(0,)] * batters
    )
