"""Join keys to all their matching prefixes in another table using a sort-merge range join.

Strings with a given prefix form an interval in byte order, and any two such intervals are nested
or disjoint. After sorting the keys together with the interval endpoints, a sweep that pushes at
each start and pops at each end has exactly the current key's prefixes on its stack.

Every stack entry is a prefix of the current key, so its length identifies it. The stack is
therefore stored as a bitmask with one bit per (length, tag): a push adds the bit, a pop subtracts
it. This makes the sweep a running sum, computed per partition in parallel and then combined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    floor,
    getbit,
    length,
    lit,
    struct,
)

from starmart.operators.running import with_range_blocks, with_running_sums

_SLOTS_PER_WORD = 62

_PUSH, _PROBE, _POP = 1, 0, -1

# This byte never occurs in UTF-8, so prefix + sentinel sorts after every string with that prefix.
_END_SENTINEL = b"\xff"

_SLOT_TYPE = "struct<length: int, tag: string>"


def with_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column of matching key prefixes to each distinct (``key``, ``value``) row.

    ``prefixes`` must have a ``prefix`` and a low-cardinality ``tag``, both non-null. The stack
    holds the ``length`` and ``tag`` of each match, sorted by both. Neither table is broadcast, and
    rows with the same key are spread across partitions by ``value``. Only the distinct
    (length, tag) pairs are collected to the driver.
    """
    slot = struct(length("prefix").alias("length"), "tag")
    entries_df = prefixes.select("prefix", slot.alias("slot")).distinct()
    slot_rows = sorted(entries_df.select("slot.*").distinct().collect())
    slots = array(*(struct(*map(lit, row)) for row in slot_rows)).cast(
        f"array<{_SLOT_TYPE}>"
    )
    word_cols = [
        f"word{word_idx}" for word_idx in range(len(slot_rows) // _SLOTS_PER_WORD + 1)
    ]

    start = col("prefix").cast("binary")
    endpoints = [start, lit(_PUSH), concat(start, lit(_END_SENTINEL)), lit(_POP)]
    endpoints_df = entries_df.select(
        F.stack(lit(2), *endpoints).alias("at", "step"),
        (array_position(slots, col("slot")) - 1).cast("int").alias("slot"),
    )
    events_df = probes.select(
        col("key").cast("binary").alias("at"), lit(_PROBE).alias("step"), "value"
    ).unionByName(endpoints_df, allowMissingColumns=True)

    def build_delta(word_idx: int) -> Column:
        bit = f"shiftleft(1L, slot % {_SLOTS_PER_WORD})"
        return expr(f"if(slot div {_SLOTS_PER_WORD} = {word_idx}, step * {bit}, 0L)")

    def is_on_stack(_: Column, slot_idx: Column) -> Column:
        word = array(*word_cols)[floor(slot_idx / _SLOTS_PER_WORD)]
        return getbit(word, slot_idx % _SLOTS_PER_WORD) == 1

    # Break ties so that a key equal to a prefix sorts after that prefix's push event.
    sort_cols = ["at", "tie", "value", "slot"]
    ordered_df = with_range_blocks(events_df.withColumn("tie", -col("step")), sort_cols)
    deltas = {name: build_delta(word_idx) for word_idx, name in enumerate(word_cols)}
    masks_df = with_running_sums(ordered_df, [], ["_block"], sort_cols, deltas).filter(
        col("step") == _PROBE
    )
    stack = F.filter(slots, is_on_stack).alias("stack")
    return masks_df.select(col("at").cast("string").alias("key"), "value", stack)
