"""Detect and remove benchmark contamination in training documents.

The benchmark's distinct word windows (n-grams) are broadcast as a hash set. Each document's
windows are looked up map-side, so the corpus is never shuffled. Hash matches are verified word by
word to rule out collisions.

ASCII letters are lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters,
so matching ignores ASCII case, punctuation and line breaks.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    regexp_extract_all,
    struct,
    translate,
)

from starmart.llm.blocks import (
    BLOCK_BYTES,
    SliceHashes,
    binary_array,
    block_slices,
    flat_bytes,
    list_array,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    runs,
    struct_array,
    segment_sums,
)
from starmart.llm.columns import sanitized_text, unique_column_name, with_struct_fields
from starmart.storage.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Byte-level equivalent of _WORD: lowercases word bytes and maps all other bytes to zero.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()
)

# Broadcast overhead per window, beyond its text and item ID: hash, offsets and Bloom filter.
_OVERHEAD_BYTES = 64

_FINDINGS_SCHEMA = """struct<
    n_words: long, n_hit: long, item_ids: array<string>,
    hit_spans: array<struct<start: long, end: long, first_word: long, n_words: long>>,
    clean_text: string>"""


class _Words:
    """Normalised words for a block of texts. The words of text ``i`` start at ``offsets[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = flat_bytes(texts)
        normalized = np.frombuffer(
            self.texts.values.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
        )
        self.starts, self.ends = runs(normalized != 0, self.texts.offsets)
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)
        self.hashes = SliceHashes(SliceHashes(normalized).of(self.starts, self.ends))
        self._with_gaps = binary_array(
            normalized, np.column_stack([self.starts, self.ends]).ravel()
        )

    def spelling(self, word_indices: np.ndarray) -> pa.Array:
        return self._with_gaps.take(2 * word_indices)

    def text_number(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1


class _WindowSet(NamedTuple):
    """Distinct windows sorted by hash, with a Bloom filter (``sieve``) to reject most misses."""

    sieve: np.ndarray
    hashes: np.ndarray
    windows: pa.Array
    item_ids: pa.Array
    lengths: np.ndarray
    distinct_lengths: list[int]

    @classmethod
    def of(cls, table: pa.Table) -> "_WindowSet":
        grouped = table.group_by("window").aggregate([("item_id", "list")])
        windows, item_ids = (
            grouped[name].combine_chunks() for name in ("window", "item_id_list")
        )
        hashes = np.zeros(len(windows), np.uint64)
        lengths = np.zeros(len(windows), np.int32)
        for block in block_slices(windows, BLOCK_BYTES):
            words = _Words(windows[block])
            hashes[block] = words.hashes.of(words.offsets[:-1], words.offsets[1:])
            lengths[block] = np.diff(words.offsets)
        bloom_filter = np.zeros(16 << len(hashes).bit_length(), bool)
        bloom_filter[hashes.view(np.int64) & (len(bloom_filter) - 1)] = True
        order = np.argsort(hashes)
        sorted_fields = (
            hashes[order],
            windows.take(order),
            item_ids.take(order),
            lengths[order],
        )
        return cls(bloom_filter, *sorted_fields, np.unique(lengths).tolist())

    def occurrences(self, words: _Words, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word index and window index of each verified match of this length."""
        hashes = words.hashes.of(slice(None, -length), slice(length, None))
        starts = np.flatnonzero(
            self.sieve[hashes.view(np.int64) & (len(self.sieve) - 1)]
        )
        starts = starts[starts + length <= words.offsets[words.text_number(starts) + 1]]
        low, high = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, window_indices = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        is_match = self.lengths[window_indices] == length
        starts, window_indices = starts[is_match], window_indices[is_match]

        expected = (
            pc.split_pattern(self.windows.take(window_indices), " ")
            .flatten()
            .cast(pa.large_binary())
        )
        actual = words.spelling((starts[:, None] + np.arange(length)).ravel())
        is_match = (
            pc.equal(actual, expected)
            .to_numpy(zero_copy_only=False)
            .reshape(-1, length)
            .all(1)
        )
        return starts[is_match], window_indices[is_match]


def _extract_and_remove_hit_spans(
    words: _Words, hit_mask: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each text's matched spans and the text with them removed (null if none matched)."""
    span_starts, span_ends = runs(hit_mask, words.offsets)
    span_offsets = np.searchsorted(span_starts, words.offsets)
    data, text_offsets = words.texts
    span_bounds = np.column_stack(
        [words.starts[span_starts], words.ends[span_ends - 1]]
    )
    clean_texts = [None] * (len(text_offsets) - 1)
    for text_index in np.flatnonzero(np.diff(span_offsets)):
        text_spans = span_bounds[
            span_offsets[text_index] : span_offsets[text_index + 1]
        ]
        split_offsets = np.concatenate(
            [
                text_offsets[[text_index]],
                text_spans.ravel(),
                text_offsets[[text_index + 1]],
            ]
        )
        parts = binary_array(data, split_offsets).cast(pa.large_string())
        clean_texts[text_index] = "".join(parts[::2].to_pylist())
        text_spans[:] = np.cumsum(pc.utf8_length(parts).to_numpy())[:-1].reshape(-1, 2)
    spans = struct_array(
        start=span_bounds[:, 0],
        end=span_bounds[:, 1],
        first_word=span_starts - words.offsets[words.text_number(span_starts)],
        n_words=span_ends - span_starts,
    )
    return list_array(spans, span_offsets), pa.array(clean_texts, pa.string())


def _sorted_distinct_by_group(
    group_ids: np.ndarray, values: pa.Array, n_groups: int
) -> pa.Array:
    """Return the sorted distinct values for each group ID in ``range(n_groups)``."""
    pairs = pa.table({"owner": group_ids, "value": values})
    pairs = pairs.group_by(["owner", "value"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("owner", "ascending"), ("value", "ascending")])
    group_sizes = np.bincount(pairs["owner"].to_numpy(), minlength=n_groups)
    return list_array(pairs["value"].combine_chunks(), lengths_to_offsets(group_sizes))


def _scan(
    window_set: _WindowSet, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    """Scan a block of texts and merge the matches with the spans and item IDs of earlier scans."""
    words = _Words(texts)
    hit_mask = np.zeros(len(words.starts), bool)
    starts, length = (
        spans.flatten().field(name).to_numpy() for name in ("first_word", "n_words")
    )
    hit_mask[
        concat_ranges(
            words.offsets[spans.value_parent_indices().to_numpy()] + starts, length
        )
    ] = True
    group_ids = [item_ids.value_parent_indices().to_numpy()]
    matched_item_ids = [item_ids.flatten()]

    for length in window_set.distinct_lengths:
        starts, window_indices = window_set.occurrences(words, length)
        hit_mask[starts[:, None] + np.arange(length)] = True
        pair_keys = np.unique(
            words.text_number(starts) * len(window_set.hashes) + window_indices
        )
        text_indices, window_indices = np.divmod(pair_keys, len(window_set.hashes))
        window_item_ids = window_set.item_ids.take(window_indices)
        group_ids.append(
            text_indices[window_item_ids.value_parent_indices().to_numpy()]
        )
        matched_item_ids.append(window_item_ids.flatten())

    hit_spans, clean_texts = _extract_and_remove_hit_spans(words, hit_mask)
    return struct_array(
        n_words=np.diff(words.offsets),
        n_hit=segment_sums(hit_mask, words.offsets),
        item_ids=_sorted_distinct_by_group(
            np.concatenate(group_ids), pa.concat_arrays(matched_item_ids), len(texts)
        ),
        hit_spans=hit_spans,
        clean_text=clean_texts,
    )


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs of the benchmark.

    An item shorter than ``window_words`` yields a single window, unless it has no words.
    """
    lowercased = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")
    words_sql = ", ".join(
        f"get(words, start + {offset})" for offset in range(window_words)
    )
    starts_sql = f"sequence(0, greatest(size(words) - {window_words}, 0))"
    windows_sql = f"transform({starts_sql}, start -> concat_ws(' ', {words_sql}))"
    return (
        benchmark.select(sanitized_text("item_id").alias("item_id"), words)
        .selectExpr("item_id", f"explode({windows_sql}) AS window")
        .filter("window != ''")
        .distinct()
    )


def _partition_windows(
    benchmark: DataFrame, window_words: int, max_bytes: int
) -> Iterator[_WindowSet]:
    """Hash-partition the windows into the fewest sets that each fit in roughly ``max_bytes``."""
    total_bytes = expr(
        f"sum(octet_length(window) + octet_length(item_id) + {_OVERHEAD_BYTES}) AS bytes"
    )
    windows_df, metrics = materialize_with_metrics(
        benchmark_windows(benchmark, window_words), total_bytes
    )
    n_partitions = math.ceil((metrics["bytes"] or 1) / max_bytes)
    for partition_id in range(n_partitions):
        partition_df = windows_df.filter(
            f"pmod(xxhash64(window, item_id), {n_partitions}) = {partition_id}"
        )
        yield _WindowSet.of(partition_df.toArrow())


def _match_window_set(
    docs: DataFrame, window_set: _WindowSet, previous_findings: Column
) -> Column:
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(tuple(window_set))
    return map_blocks(
        lambda *block: _scan(_WindowSet(*broadcast_windows.value), *block),
        _FINDINGS_SCHEMA,
        sanitized_text(),
        previous_findings["hit_spans"],
        previous_findings["item_ids"],
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each row's ``text`` and the benchmark's ``text``.

    - ``n_words``, ``n_hit``: the word count and the number of words covered by matching windows;
    - ``item_ids``: the IDs of the matching benchmark items, as sorted strings;
    - ``hit_spans``: the contiguous spans of matched words, in code point and word offsets;
    - ``clean_text``: the text with those spans removed.

    The total size of the windows is computed first. If it exceeds ``max_broadcast_bytes``, they are
    split into partitions of about that size and the documents are scanned once per partition. This
    does not change the result.

    Texts are scanned in full, and a null text has no words. Rows are processed independently, so
    null and duplicate document IDs have no effect. A null ``item_id`` is treated as an empty string,
    and duplicate items count once. Existing columns with an output column's name are overwritten.
    An empty benchmark matches nothing, and empty ``docs`` give an empty result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    findings_col = unique_column_name(docs, "found")
    empty_findings = from_json(
        lit('{"item_ids": [], "hit_spans": []}'), _FINDINGS_SCHEMA
    )
    scanned_df = docs.withColumn(findings_col, empty_findings)
    for partition_id, window_set in enumerate(
        _partition_windows(benchmark, window_words, max_broadcast_bytes)
    ):
        previous_df = materialize(scanned_df) if partition_id else scanned_df
        scanned_df = previous_df.withColumn(
            findings_col, _match_window_set(docs, window_set, col(findings_col))
        )
    flattened_df = with_struct_fields(scanned_df, col(findings_col)).drop(findings_col)
    return flattened_df.withColumn("clean_text", coalesce("clean_text", "text"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.0,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove the overlap detected by ``find_contamination``, preserving the columns of ``docs``.

    Documents whose fraction of matched words exceeds ``max_hit_share`` are dropped, and matched
    spans are removed from the rest. Use 0 to drop every contaminated document, or 1 to only remove
    spans.
    """
    packed_df = docs.select("text", struct("*").alias("row"))
    findings_df = find_contamination(packed_df, benchmark, window_words)
    filtered_df = findings_df.filter(col("n_hit") <= max_hit_share * col("n_words"))
    cleaned_row = col("row").withField("text", col("clean_text"))
    return filtered_df.select(cleaned_row.alias("row")).select("row.*")
