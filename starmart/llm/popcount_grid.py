"""Find all 64-bit fingerprints within a small Hamming distance using a grid-based range join.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segment
popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints.

With a boundary between consecutive values of each coordinate, the Manhattan distance is the number
of boundaries separating two points. Boundaries are assigned round-robin to ``d + 2`` groups, and
each pair of groups defines a grid. Points within distance ``d`` are separated by at most ``d``
groups, so they share a cell in at least one grid and neighbouring cells need not be searched.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from starmart.operators.concurrency import repartition_by_keys
from starmart.operators.joins import BulkLookup
from starmart.storage.scratch import materialize

BITS = 64


def embed(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its popcount, encoded in unary.

    Each result bit indicates which side of one boundary the point is on, so the Manhattan
    distance between two points is the popcount of their XOR.
    """
    coordinates = []
    for start in range(0, BITS, segment_bits):
        segment = shiftrightunsigned(fingerprint, start).bitwiseAND(
            (1 << segment_bits) - 1
        )
        unary = call_function("shiftleft", lit(1).cast("long"), bit_count(segment)) - 1
        coordinates.append(shiftleft(unary, start))
    return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), coordinates)


def _grid_masks(max_distance: int) -> list[int]:
    """Return each grid's boundaries as a signed bitmask over an embedded point."""
    num_groups = max_distance + 2
    masks = [
        sum(1 << bit for bit in range(BITS) if bit % num_groups in group_pair)
        for group_pair in combinations(range(num_groups), 2)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _subgrid_masks(max_distance: int) -> Column:
    """Distribute the set bits of ``varying`` round-robin across ``max_distance + 1`` masks."""
    num_groups = max_distance + 1
    varying_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1)"
    return expr(f"""
        transform(sequence(0, {num_groups - 1}), family -> aggregate(
            filter({varying_bits}, (bit, place) -> place % {num_groups} = family),
            0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS grids""")


def _split_oversized_cells(
    cells_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Repeatedly subdivide cells until none has more than ``cell_size`` points.

    Subgrids use single-bit segments, so they also separate fingerprints with the same embedding.
    Fingerprints within distance ``d`` agree on one of ``d + 1`` masks, so they still share a cell.
    """
    completed_dfs = []
    while True:
        stats_df = cells_df.groupBy("cell").agg(
            expr("count(*) AS points"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        grids_df = stats_df.filter(col("points") > cell_size).select(
            "cell", _subgrid_masks(max_distance)
        )
        oversized_lookup = BulkLookup(grids_df, ["cell"], expr("count(*) AS cells"))
        if not oversized_lookup.measured["cells"]:
            return reduce(lambda acc, df: acc.unionByName(df), completed_dfs, cells_df)
        joined_df = oversized_lookup.attach(cells_df)
        completed_dfs.append(
            joined_df.filter("grids IS NULL").select(*cells_df.columns)
        )
        subcells = "transform(grids, mask -> xxhash64(cell, mask, fingerprint & mask))"
        oversized_df = joined_df.filter("grids IS NOT NULL")
        cells_df = materialize(
            oversized_df.selectExpr("fingerprint", f"explode({subcells}) AS cell")
        )


def _find_close_pairs(
    cells: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within ``max_distance``. Rows must be sorted by cell and coordinate sum.

    Each row is compared with subsequent rows while they share its cell and the sums are in range.
    """
    sums = np.bitwise_count(points).astype(np.int8)
    left = np.arange(len(cells))
    offset = 0
    while len(left):
        offset += 1
        left = left[left + offset < len(cells)]
        right = left + offset
        left = left[
            (cells[left] == cells[right]) & (sums[right] - sums[left] <= max_distance)
        ]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        verified = candidates[distances <= max_distance]
        yield verified, verified + offset


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. ``roots`` maps each node to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _spanning_edges(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest (fewer edges than rows) of the close pairs in complete cells."""
    cells, points, fingerprints = (
        table[name].to_numpy().view(np.uint64)
        for name in ("cell", "point", "fingerprint")
    )
    nodes, node_by_row = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_close_pairs(cells, points, fingerprints, max_distance):
        _union_sets(roots, node_by_row[left], node_by_row[right])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"source": nodes[roots[non_roots]], "target": nodes[non_roots]}
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by cell so that no cell is split across output tables."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        cells = table["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        yield table[:last_cell_start]
        buffered = table[last_cell_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    cell_size: int = 2_048,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    Each cell emits only a spanning forest, but the ``source``-``target`` edges have the same
    connected components as the full set of matching pairs. The tuning parameters do not affect
    those components: a smaller ``segment_bits`` tightens the lower bound, and ``cell_size`` caps
    the number of points compared pairwise.
    """
    if segment_bits not in (1, 2, 4, 8, 16):
        raise ValueError("segment_bits must be 1, 2, 4, 8 or 16")
    if max_distance < 0 or cell_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of cell_size"
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_cell(batches):
            yield _spanning_edges(table, max_distance)

    point = embed(col("fingerprint"), segment_bits)
    cells = [
        expr(f"xxhash64({mask}L, point & {mask}L)")
        for mask in _grid_masks(max_distance)
    ]
    cells_df = fingerprints.withColumn("point", point).select(
        "fingerprint", explode(array(*cells)).alias("cell")
    )
    return (
        repartition_by_keys(
            _split_oversized_cells(cells_df, max_distance, cell_size), "cell"
        )
        .sortWithinPartitions("cell", bit_count("fingerprint"))
        .withColumn("point", point)
        .mapInArrow(find_partition_edges, "source long, target long")
        .distinct()
    )
