"""Tests comparing operators with native window functions and brute-force implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number

from starmart.operators.frequent_sets import find_frequent_itemsets
from starmart.operators.graph import connected_components
from starmart.operators.id_ranges import build_value_range_filter
from starmart.operators.id_sets import IdSet, with_preceding_count
from starmart.operators.linear_system import solve
from starmart.operators.neighbours import nearest_neighbours
from starmart.operators.running import (
    id_blocks,
    with_row_number,
    with_running_sums,
    with_sliding_window,
)
from starmart.operators.similar_text import find_single_edit_pairs
from starmart.operators.versions import get_latest_per_id
from tests.support import brute_force
from tests.support.results import collect_sorted_rows

# ID ranges that cross word and block boundaries and include the minimum and maximum bigint.
STARTS = (-(2**63), -70, 2**16 - 70, 2**40 - 70, 2**63 - 140)
IDS = [start + n for start in STARTS for n in range(140)]


def make_ordered_window():
    return Window.partitionBy("team").orderBy("id")


@pytest.fixture(scope="module")
def scores(spark):
    rng = Random(0)
    rows = [(rng.choice("aaabc"), id_, rng.randrange(-1, 7)) for id_ in IDS]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "team string, id bigint, runs bigint").cache()


def test_running_sums_match_native_window(scores):
    result_df = with_running_sums(
        scores, ["team"], id_blocks("id"), ["id"], {"total": col("runs")}
    )
    expected_df = scores.select("id", F.sum("runs").over(make_ordered_window()))
    assert collect_sorted_rows(result_df, "id", "total") == collect_sorted_rows(
        expected_df
    )


def test_preceding_count_matches_native_window(scores):
    is_high = col("runs") > 3
    result_df = with_preceding_count(scores, ["team"], "id", is_high, "earlier")
    expected_count = count_if(is_high).over(
        make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted_rows(result_df, "id", "earlier") == collect_sorted_rows(
        scores.select("id", expected_count)
    )


@pytest.mark.parametrize("keys", [[], ["team"]])
def test_row_numbers_are_contiguous_across_partitions(scores, many_partitions, keys):
    expected_df = scores.select(
        "id", row_number().over(Window.partitionBy(*keys).orderBy("id"))
    )
    assert collect_sorted_rows(
        with_row_number(scores, ["id"], "n", keys), "id", "n"
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("block_rows", [2, 7])
def test_sliding_windows_span_block_boundaries(scores, block_rows):
    def build_window_columns(window):
        return {"nearby": F.sum("runs").over(window.rowsBetween(-3, 3))}

    numbered_df = with_row_number(scores, ["id"], "n", ["team"])
    result_df = with_sliding_window(
        numbered_df, ["team"], "n", 3, build_window_columns, block_rows
    )
    expected_df = scores.withColumns(build_window_columns(make_ordered_window()))
    assert collect_sorted_rows(result_df, "id", "nearby") == collect_sorted_rows(
        expected_df, "id", "nearby"
    )


def test_keeps_latest_version_per_id_regardless_of_version_count(spark):
    rng = Random(0)
    version_counts = {id_: rng.choice([1] * 40 + [2, 2, 3, 4, 5]) for id_ in IDS}
    rows = [
        (id_, n, n or None)
        for id_, count in version_counts.items()
        for n in range(count)
    ]
    df = spark.createDataFrame(rows, "id bigint, version int, value int")
    latest_df = get_latest_per_id(df, "id", "version", ["value"])
    assert collect_sorted_rows(latest_df) == [
        (id_, count - 1 or None) for id_, count in version_counts.items()
    ]


def test_id_set_selects_exactly_its_members(scores):
    members_df = scores.filter("runs = 6")
    selected_df = IdSet.of(members_df, "id").select(scores)
    assert collect_sorted_rows(selected_df, "id") == collect_sorted_rows(
        members_df, "id"
    )


def test_range_filter_on_existing_rows_does_not_change_duplicate_ids(spark):
    rng = Random(0)
    id_counts = {id_: rng.choice([0, *[1] * 40, 2, 2, 3, 4]) for id_ in IDS}
    existing_ids = rng.sample(IDS, 40)
    incoming_ids = [
        None,
        None,
        *(id_ for id_, count in id_counts.items() for _ in range(count)),
    ]
    incoming_df = spark.createDataFrame([(id_,) for id_ in incoming_ids], "id bigint")
    existing_df = spark.createDataFrame(
        [(id_,) for id_ in [None, *existing_ids]], "id bigint"
    )

    def find_duplicate_ids(existing):
        return {
            row.id
            for row in IdSet.repeated(incoming_df, "id", existing)
            .select(incoming_df)
            .collect()
        }

    duplicate_ids = find_duplicate_ids(
        lambda ids: existing_df.filter(build_value_range_filter("id", ids))
    )
    assert duplicate_ids == find_duplicate_ids(existing_df) and duplicate_ids < set(
        incoming_ids
    ) - {None}
    assert duplicate_ids >= {
        id_ for id_, count in id_counts.items() if count + (id_ in existing_ids) > 1
    }


def test_finds_all_pairs_at_edit_distance_one(spark):
    rng = Random(0)
    texts = {
        "".join(rng.choices("abé\U00020bb7", k=rng.randrange(6))) for _ in range(400)
    }
    rows = [(1, text) for text in texts] + [(2, "az")]
    df = spark.createDataFrame(rows, "team int, name string")
    pairs = combinations(sorted(texts), 2)
    expected = [pair for pair in pairs if brute_force.edit_distance(*pair) == 1]
    assert (
        collect_sorted_rows(
            find_single_edit_pairs(df, ["team"], "name"), "text_a", "text_b"
        )
        == expected
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(1000, 1000 + n) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert brute_force.group_by_label(
        components_df.collect()
    ) == brute_force.find_components(edges)


def test_frequent_itemsets_are_exact_with_skewed_basket_sizes(spark):
    rng = Random(0)
    small_baskets = [set(rng.sample(range(9), rng.randrange(1, 7))) for _ in range(25)]
    baskets = [*small_baskets, set(range(1, 5000)), set(range(3, 6000))]
    rows = [
        ("g", n, item, n % 2 == 1)
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    expected = []
    for items in (
        items for size in (2, 3, 4) for items in combinations(range(9), size)
    ):
        supporting_baskets = [
            n for n, basket in enumerate(baskets) if basket >= set(items)
        ]
        if len(supporting_baskets) >= 3:
            expected.append(
                (
                    "g",
                    list(items),
                    len(supporting_baskets),
                    sum(n % 2 for n in supporting_baskets),
                )
            )
    df = spark.createDataFrame(
        rows, "group string, basket int, item int, marked boolean"
    )
    assert collect_sorted_rows(
        find_frequent_itemsets(df, min_baskets=3, max_size=4)
    ) == sorted(expected)


def test_nearest_neighbours_handles_many_identical_points(spark):
    points = [(n, 0.5, 0.5) for n in range(3000)] + [
        (-n, 0.0, n / 100) for n in range(1, 5)
    ]
    neighbours_df = nearest_neighbours(
        spark.createDataFrame(points, "id int, x double, y double"), 3
    )
    rows = neighbours_df.collect()
    assert set(Counter(row.id for row in rows).values()) == {3}
    assert len({(row.id, row.neighbour) for row in rows}) == 3 * len(points)
    assert all(
        (row.id < 0) == (row.neighbour < 0) and row.id != row.neighbour for row in rows
    )


@pytest.fixture
def chain_system(spark):
    """Return the equations, links and exact solution of an 8x8 tridiagonal system."""
    matrix = 3 * np.eye(8) - np.eye(8, k=1) - np.eye(8, k=-1)
    rhs = np.arange(8.0)
    equations = [(n, 3.0, 0.0, float(rhs[n])) for n in range(8)]
    links = [(a, b, -1.0) for a in range(8) for b in range(8) if abs(a - b) == 1]
    return (
        spark.createDataFrame(
            equations, "node int, diagonal double, x double, residual double"
        ),
        spark.createDataFrame(links, "source int, target int, weight double").cache(),
        np.linalg.solve(matrix, rhs),
    )


def test_solver_converges_to_exact_solution(chain_system):
    equations_df, links_df, expected = chain_system
    solution_df = solve(equations_df, links_df, lambda residual, _: residual < 1e-10)
    assert [x for _, x in collect_sorted_rows(solution_df)] == pytest.approx(expected)


def test_solver_raises_if_not_converged_within_max_iterations(chain_system):
    equations_df, links_df, _ = chain_system
    with pytest.raises(RuntimeError, match="2 iterations"):
        solve(
            equations_df,
            links_df,
            lambda residual, _: residual < 1e-10,
            max_iterations=2,
        )


def test_frequent_itemsets_are_exact_when_large_baskets_are_expanded_in_parallel(spark):
    baskets = [range(200), range(5, 210), range(50, 250), range(120, 220)]
    rows = [
        ("g", n, item, False) for n, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    df = spark.createDataFrame(
        rows, "group string, basket int, item int, marked boolean"
    )
    itemsets = collect_sorted_rows(
        find_frequent_itemsets(df, min_baskets=3, max_size=2), "items", "baskets"
    )
    assert itemsets == sorted(
        (list(pair), count) for pair, count in pair_counts.items() if count >= 3
    )
