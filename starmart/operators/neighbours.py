"""Approximate nearest neighbours for low-dimensional data, at a fixed cost per point.

Points are sorted along several Z-order curves, each over a randomly rotated and shifted grid, and
compared only within a small window on each curve. Nearby points that one grid separates fall
together in another (Liao, Lopez and Leutenegger, 2001). There is no bucketing, so dense clusters
and duplicate points do not cause skew.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    expr,
    inline,
    sort_array,
    struct,
)

from starmart.operators.running import with_row_number, with_sliding_window


def _compute_z_order_positions(
    points: DataFrame, axes: list[str], num_curves: int, seed: int
) -> DataFrame:
    """Return one row per point and ``curve``, with its grid cell's Z-order index as ``z``."""
    rng = np.random.default_rng(seed)
    ndim, bits = len(axes), 62 // len(axes)

    def build_random_grid_expr() -> str:
        rotation, _ = np.linalg.qr(rng.normal(size=(ndim, ndim)))
        rotated = [
            " + ".join(f"{row[i]}D * {x}" for i, x in enumerate(axes))
            for row in rotation
        ]
        # Rotated coordinates are in [-1, 1]; the shift moves them into [0, 3].
        cells = [
            f"bigint(({coord} + {1 + rng.random()}D) / 3 * {2**bits})"
            for coord in rotated
        ]
        return f"array({', '.join(cells)})"

    grids = ", ".join(build_random_grid_expr() for _ in range(num_curves))
    interleaved = " + ".join(
        f"shiftleft(cell[{axis}] & {1 << bit}, {bit * (ndim - 1) + axis})"
        for bit in range(bits)
        for axis in range(ndim)
    )
    point_cells = points.selectExpr("*", f"posexplode(array({grids})) AS (curve, cell)")
    return point_cells.selectExpr(*points.columns, "curve", f"{interleaved} AS z")


def nearest_neighbours(
    points: DataFrame,
    k: int,
    num_curves: int = 8,
    window_radius: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return ``k`` neighbours per point as (id, place, neighbour, distance), ranked by distance.

    ``points`` has a unique ``id``; its other columns are coordinates within the unit ball.
    Distances are exact and Euclidean. Raise ``num_curves`` or ``window_radius`` to improve recall.
    """
    axes = [name for name in points.columns if name != "id"]
    window_radius = max(window_radius, k)
    squared_distance = " + ".join(f"pow(other.{x} - {x}, 2)" for x in axes)
    distances = expr(
        f"""transform(
            filter(nearby, other -> other.id != id),
            other -> struct(sqrt({squared_distance}) AS distance, other.id AS neighbour))"""
    )

    def collect_nearby(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-window_radius, window_radius)
        return {"nearby": collect_list(struct(*points.columns)).over(frame)}

    z_positions = _compute_z_order_positions(points, axes, num_curves, seed)
    numbered = with_row_number(z_positions, ["z", *axes, "id"], "position", ["curve"])
    candidates = with_sliding_window(
        numbered, ["curve"], "position", window_radius, collect_nearby
    ).select("id", inline(F.slice(sort_array(distances), 1, k)))
    rank = dense_rank().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    ranked = candidates.select("id", rank.alias("place"), "neighbour", "distance")
    return ranked.filter(col("place") <= k).distinct()
