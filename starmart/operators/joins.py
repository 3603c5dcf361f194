"""Skew-aware joins between a large table and a much smaller one of unknown size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starmart.storage.scratch import materialize_with_count, materialize_with_metrics

# Ratio of in-memory size to compressed file size, which Spark's broadcast threshold applies to.
_MEMORY_EXPANSION_FACTOR = 6

ROWS_OF_A_BUSY_KEY = 10_000

# Isolate only the hottest keys to bound the broadcast size. Any remaining key has less than
# 1/10,000 of the rows and is shuffled normally.
_MAX_HOT_KEYS = 10_000

_ALL_PARTITIONS = 1_000_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregated ``lookup_df`` while allowing AQE skew join optimization.

    There is no broadcast hint; Spark broadcasts ``lookup_df`` if it is under the threshold.
    Otherwise AQE splits skewed partitions of ``df`` across tasks, but only if both sides come
    directly from a shuffle, and a table just grouped by the join key would not be reshuffled.
    A no-op coalesce discards its known partitioning to force that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(lookup_df.coalesce(_ALL_PARTITIONS), join_keys, how)


class SkewSplit(NamedTuple):
    """Rows with hot keys, the remaining rows, and the hot keys themselves."""

    busy: DataFrame
    others: DataFrame
    busy_keys: DataFrame


def split_hot_keys(df: DataFrame, on: Sequence[str]) -> SkewSplit:
    """Count rows per key and split off those whose keys would skew a shuffle."""
    # Wrapping the key in a struct makes the joins null-safe, so null can be a hot key too.
    keyed = df.withColumn("_key", struct(*on))
    counts = keyed.groupBy("_key").count().filter(f"count >= {ROWS_OF_A_BUSY_KEY}")
    hot_keys, num_hot = materialize_with_count(
        counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS)
    )
    # With no hot keys, a constant false filter lets the optimizer prune both joins and one scan.
    hot_keys = broadcast(hot_keys) if num_hot else hot_keys.filter("false")
    return SkewSplit(
        busy=keyed.join(hot_keys, "_key", "left_semi").drop("_key"),
        others=keyed.join(hot_keys, "_key", "left_anti").drop("_key"),
        busy_keys=hot_keys.select("_key.*"),
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate in-memory size as 8 bytes per field, including nested fields, plus string bytes."""
    if isinstance(data_type, StructType):
        sizes = (
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        return sum(sizes, lit(16).cast("long"))
    if isinstance(data_type, ArrayType | MapType):
        return _estimate_size_bytes(to_json(value), StringType())
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    return lit(8)


class BulkLookup:
    """A materialized lookup table with one row per key, for joining to the raw feed.

    Spark detects skew by compressed size and can miss duplicate rows, which compress well. Use this
    instead of ``lookup`` for unaggregated input. ``measured`` holds the table's estimated in-memory
    size as ``bytes``, plus any additional named metrics.
    """

    def __init__(
        self, lookup_df: DataFrame, on: Sequence[str], *metrics: Column
    ) -> None:
        row_bytes = _estimate_size_bytes(struct(*lookup_df.columns), lookup_df.schema)
        total_bytes = coalesce(F.sum(row_bytes), lit(0)).alias("bytes")
        self.table, self.measured = materialize_with_metrics(
            lookup_df, total_bytes, *metrics
        )
        self.on = list(on)
        broadcast_threshold = lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
        self.is_small = (
            self.measured["bytes"] <= _MEMORY_EXPANSION_FACTOR * broadcast_threshold
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table with a left or inner join.

        A small table, based on ``spark.sql.autoBroadcastJoinThreshold``, is broadcast in full.
        Otherwise, hot keys use a broadcast join to avoid a skewed shuffle and the remaining keys
        use a sort-merge join.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.on, how)
        hot_df, remaining_df, hot_keys = split_hot_keys(df, self.on)
        hot_lookup = broadcast(self.table.join(hot_keys, self.on, "left_semi"))
        shuffled = remaining_df.join(self.table.hint("merge"), self.on, how)
        return hot_df.join(hot_lookup, self.on, how).union(shuffled)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt: Column
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, which may have several rows per key, salting hot keys.

    Each hot key gets salt buckets in proportion to its row count, and only that key's lookup rows
    are replicated to each bucket. ``salt`` assigns rows to buckets. It must differ between
    duplicate rows and be deterministic across task retries.
    """
    required_salts = ceil(count("*") / ROWS_OF_A_BUSY_KEY).alias("_lanes")
    hot_keys = BulkLookup(df.groupBy(*on).agg(required_salts).filter("_lanes > 1"), on)
    num_salts = coalesce("_lanes", lit(1))
    salted = hot_keys.attach(df).select(
        *df.columns, pmod(salt, num_salts).alias("_lane")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_lane")
    replicated = hot_keys.attach(lookup_df).select(*lookup_df.columns, all_salts)
    return salted.join(replicated, [*on, "_lane"]).drop("_lane")
