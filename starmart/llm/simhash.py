"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmart.llm.blocks import map_blocks
from starmart.llm.columns import sanitized_text, unique_column_name
from starmart.llm.popcount_grid import BITS, find_similarity_edges
from starmart.operators.graph import connected_components
from starmart.operators.joins import BulkLookup, lookup
from starmart.storage.scratch import materialize

HASH_SEED = 42

# The largest batch whose per-bit counts cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 65_535


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of non-null text, as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    ``shingle_words`` words (or all words, if there are fewer) is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes, so text with no words has
    fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(value, shingle_words) for value in encoded], pa.int64()
        )

    return map_blocks(compute_fingerprints, "long", text)


def _with_components(groups_df: DataFrame, max_distance: int) -> DataFrame:
    """Add the connected ``component`` of each distinct ``fingerprint``; null if it is isolated."""
    edges_df = materialize(
        find_similarity_edges(groups_df.select("fingerprint"), max_distance)
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    return groups_df.join(components_df, "fingerprint", "left")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Rows are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest ``doc_id`` in the connected component.
    Texts are read once, in full, and never shuffled. Fingerprints are deduplicated before the
    similarity search.

    Null or blank text has fingerprint zero, which is matched like any other. Duplicate rows are
    preserved, and sharing an ID does not connect rows. Null IDs are ignored when labeling a
    component, so ``component_id`` is null only if all its IDs are null. Other columns are ignored.
    Empty input returns an empty result.
    """
    fingerprint = simhash(sanitized_text(), shingle_words).alias("fingerprint")
    hashed_df = materialize(docs.select("doc_id", fingerprint))
    groups_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), count("*").alias("rows")
        )
    )
    duplicates_df = materialize(
        _with_components(groups_df, max_distance)
        .filter("component IS NOT NULL OR rows > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    labels_df = duplicates_df.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    labeled_df = lookup(duplicates_df, labels_df, "component").select(
        "fingerprint", "component_id"
    )
    return (
        BulkLookup(labeled_df, ["fingerprint"])
        .attach(hashed_df)
        .select(
            "doc_id",
            "fingerprint",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster in ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties, such as duplicate rows, are
    broken by content, so the result does not depend on row order.
    """
    row_key = concat_ws(":", "doc_id", xxhash64(sanitized_text()))
    rank = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", row_key.alias("identity")
    )
    hashed_df = docs.select(
        rank.alias("rank"),
        simhash(sanitized_text(), shingle_words).alias("fingerprint"),
    )
    groups_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    )
    components_df = _with_components(groups_df, max_distance)

    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "place")
    canonical_key = F.min("rank")["identity"].alias(key_col)
    canonical_keys_df = (
        components_df.groupBy(coalesce("component", "fingerprint"))
        .agg(canonical_key)
        .select(key_col)
    )
    tiebreaker = xxhash64(to_json(struct("*").withField("text", col("text").isNull())))
    # Spark also applies the one-row-per-key limit before the shuffle, dropping duplicates map-side.
    # The join reuses the window's partitioning, so texts are shuffled only once.
    return (
        docs.withColumn(key_col, row_key)
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(col(row_num_col) == 1)
        .join(materialize(canonical_keys_df), key_col)
        .drop(key_col, row_num_col)
    )
