"""Compact id range filters that enable Parquet data skipping on large tables."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

# More ranges would make the filter too long for the JVM to compile.
_MAX_RANGES = 32

# Ids are aggregated into blocks of 2^10, which are widened until there are at most _MAX_BLOCKS.
_BLOCK_BITS = range(10, 64, 8)
_MAX_BLOCKS = 10_000


def _collect_block_bounds(intervals: DataFrame) -> list[tuple[int, int]]:
    for bits in _BLOCK_BITS:
        blocks = intervals.groupBy(shiftright("low", bits)).agg(
            F.min("low"), F.max("high")
        )
        bounds = blocks.take(_MAX_BLOCKS + 1)
        if len(bounds) <= _MAX_BLOCKS:
            break
    return sorted((low, high) for _, low, high in bounds)


def compute_covering_ranges(intervals: DataFrame) -> list[tuple[int, int]]:
    """Merge two-column (low, high) intervals into a few ranges, split at the widest gaps."""
    blocks = _collect_block_bounds(intervals.toDF("low", "high").dropna())
    if not blocks:
        return []
    lows = [low for low, _ in blocks]
    highs = list(accumulate((high for _, high in blocks), max))
    gaps = sorted(
        ((lows[i] - highs[i - 1], i) for i in range(1, len(lows))), reverse=True
    )
    splits = sorted(
        i for width, i in gaps[: _MAX_RANGES - 1] if width > 1 << _BLOCK_BITS[0]
    )
    starts, stops = [0, *splits], [*splits, len(lows)]
    return [
        (lows[start], highs[stop - 1])
        for start, stop in zip(starts, stops, strict=True)
    ]


def build_interval_filter(column: str, intervals: DataFrame) -> Column:
    """Build a filter on ``column`` that covers all intervals, allowing false positives."""
    ranges = compute_covering_ranges(intervals)
    predicates = (f"{column} >= {low}L AND {column} <= {high}L" for low, high in ranges)
    return expr(" OR ".join(predicates) or "false")


def build_value_range_filter(column: str, values_df: DataFrame) -> Column:
    """Build a filter covering the ``column`` values in ``values_df``, allowing false positives."""
    return build_interval_filter(column, values_df.select(column, column))
