"""Running sums, row numbers and sliding windows over groups of any size.

A standard window processes each group in a single task. These operators split groups into
consecutive blocks, run the window within each block, and add offsets from a much smaller table of
block totals. The results are identical to those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from starmart.functions.numbers import sum_columns
from starmart.operators.concurrency import repartition_by_keys
from starmart.storage.scratch import materialize


def id_blocks(id_column: str) -> list[Column]:
    """Return outer and inner block expressions for ordering by a 64-bit id.

    An inner block spans 2^16 ids, and each level has at most 2^24 blocks per parent, regardless of
    the id distribution.
    """
    return [shiftright(id_column, 40), shiftright(id_column, 16)]


def with_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a range partition id (``_block``) and a sequential id within it (``_slot``).

    ``order_by`` must be a unique ordering. Range boundaries are sampled, so the result is
    materialized to keep block assignments stable across task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "_block": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_columns))


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column | str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum per group for each entry in ``sums``, including the current row.

    Rows are ordered by ``blocks``, outermost first, and then by ``order_by``. Keys, blocks and
    summed values must not be null.
    """
    levels = [
        block if isinstance(block, str) else f"_level{i}"
        for i, block in enumerate(blocks)
    ]
    temp_columns = {
        levels[i]: block for i, block in enumerate(blocks) if isinstance(block, Column)
    }
    df = df.withColumns({**temp_columns, **sums})
    running_window = (
        Window.partitionBy(*keys, *levels)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = df.withColumns(
        {name: F.sum(name).over(running_window) for name in sums}
    )
    # Apply the joins' null filters up front so all levels have the same filter and share one scan.
    values = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, *levels)))
    return _add_block_offsets(partial_sums, values, keys, levels, list(sums)).drop(
        *temp_columns
    )


def _add_block_offsets(
    partial_sums: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Offset each block's ``partial_sums`` by the total ``values`` of all preceding blocks."""
    if not blocks:
        return partial_sums
    *outer, inner = blocks
    totals = values.groupBy(*keys, *blocks).agg(*sum_columns(*columns))
    parent_window = Window.partitionBy(*keys, *outer).orderBy(inner)
    local_offsets = totals.withColumns(
        {name: F.sum(name).over(parent_window) - col(name) for name in columns}
    )
    offsets = _add_block_offsets(local_offsets, totals, keys, outer, columns).select(
        *keys, *blocks, struct(*columns).alias("_offset")
    )
    return (
        partial_sums.join(offsets, [*keys, *blocks], "left")
        .withColumns({name: col(name) + col(f"_offset.{name}") for name in columns})
        .drop("_offset")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, per group or globally. ``order_by`` must be a unique ordering."""
    grouped = df.withColumn("_group", struct(*keys) if keys else lit(0))
    partitioned = with_range_blocks(grouped, [*keys, *order_by])
    blocks = partitioned.groupBy("_group", "_block").agg(
        count("*").alias("_rows"), F.max("_slot").alias("_last_slot")
    )
    last_number = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_block"))
    offsets = blocks.select(
        "_group", "_block", (last_number - col("_last_slot")).alias("_shift")
    )
    return partitioned.join(offsets, ["_group", "_block"]).select(
        *df.columns, (col("_slot") + col("_shift")).alias(output_column)
    )


def with_sliding_window(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    radius: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_size: int = 1_000,
) -> DataFrame:
    """Add window columns from ``build_columns`` that look at most ``radius`` rows back or ahead.

    ``position_column`` comes from ``with_row_number``. Rows near a block boundary are replicated
    to the adjacent block so that window frames are complete.
    """
    first_block, own_block, last_block = (
        expr(f"({position_column} + {shift}) div {block_size}")
        for shift in (-radius, 0, radius)
    )
    replicated = df.withColumn("_block", explode(sequence(first_block, last_block)))
    window = Window.partitionBy(*keys, "_block").orderBy(position_column)
    windowed = repartition_by_keys(replicated, *keys, "_block").withColumns(
        build_columns(window)
    )
    return windowed.filter(col("_block") == own_block).drop("_block")
