"""Score documents with a hidden Markov language model trained on the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.

Every distinct training token is counted and has its own probability. A hidden state emits either
one of the most frequent tokens or a suffix class. Within a class, token probabilities use add-one
smoothing, with one pseudocount reserved for out-of-vocabulary tokens. This keeps the model sent to
tasks at a fixed size, while the vocabulary stays in a DataFrame that can grow with the corpus.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from starmart.llm.blocks import (
    RaggedArray,
    binary_array,
    block_slices,
    flat_bytes,
    list_array,
    map_blocks,
    runs,
    struct_array,
    segment_sums,
)
from starmart.llm.columns import sanitized_text, unique_column_name
from starmart.llm.hidden_markov import HiddenMarkovModel
from starmart.operators.joins import lookup
from starmart.storage.scratch import materialize

OWN_SYMBOLS = 4_096
ENDING_CLASSES = 1_021
MAX_BROADCAST_TOKENS = 1 << 18

_MAX_BROADCAST_TOKEN_BYTES = 48
_SUFFIX_BYTES = 3
_SYMBOL_DTYPE = np.dtype("<u2")

# Block sizes for raw texts and for encoded symbol sequences.
_TEXT_BLOCK_BYTES = 1 << 22
_SYMBOL_BLOCK_BYTES = 1 << 19

_ENCODED_SCHEMA = """
    symbols binary, n_tokens long, n_known long, log_counts double, rare_tokens array<binary>"""


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a block's tokens and per-text offsets. An empty token marks the end of each text."""
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    starts, ends = runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    word_offsets = np.searchsorted(starts, offsets)
    token_bounds = np.insert(
        np.column_stack([starts, ends]), word_offsets[1:], offsets[1:, None], axis=0
    )
    tokens = binary_array(data, token_bounds.ravel()).take(
        np.arange(0, token_bounds.size, 2)
    )
    return tokens, word_offsets + np.arange(len(offsets))


def _suffix_classes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's trailing bytes to a suffix class."""
    data, offsets = flat_bytes(tokens)
    suffixes = np.zeros(len(tokens), np.int32)
    for i in range(_SUFFIX_BYTES):
        has_byte = np.diff(offsets) > i
        suffixes[has_byte] += data[offsets[1:][has_byte] - i - 1].astype(np.int32) << (
            8 * i
        )
    return suffixes % ENDING_CLASSES


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in block_slices(batch[0], _TEXT_BLOCK_BYTES):
            tokens, counts = _tokenize(batch[0][block])[0].value_counts().flatten()
            columns = [tokens.cast(pa.binary()), _suffix_classes(tokens), counts]
            yield pa.record_batch(columns, ["token", "ending", "count"])


class _Vocabulary(NamedTuple):
    """Counts of all training tokens, plus the bounded-size summaries sent to tasks.

    Symbol IDs are assigned to the suffix classes first, then to the top ``common`` tokens.
    """

    counts: DataFrame
    common: pa.Table
    tokens_per_symbol: np.ndarray
    count_per_symbol: np.ndarray

    def log10_masses(self) -> np.ndarray:
        """Return each symbol's log10 normaliser for its add-one-smoothed token counts."""
        oov_pseudocounts = np.arange(len(self.count_per_symbol)) < ENDING_CLASSES
        return np.log10(
            self.count_per_symbol + self.tokens_per_symbol + oov_pseudocounts
        )


def _most_frequent_tokens(counts_df: DataFrame, max_tokens: int) -> pa.Table:
    """Return up to ``max_tokens`` short tokens, most frequent first.

    The frequency cutoff is chosen from a histogram of the counts.
    """
    count_bucket = floor(8 * log2("count"))
    short_tokens_df = counts_df.filter(length("token") <= _MAX_BROADCAST_TOKEN_BYTES)
    min_bucket, cumulative_tokens = math.inf, 0
    for bucket, n_tokens in sorted(
        short_tokens_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        cumulative_tokens += n_tokens
        if cumulative_tokens <= max_tokens:
            min_bucket = bucket
    top_tokens = short_tokens_df.filter(count_bucket >= min_bucket).toArrow()
    return top_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()


def _build_vocabulary(
    training_docs: DataFrame, max_broadcast_tokens: int
) -> _Vocabulary:
    counts_df = materialize(
        training_docs.select(sanitized_text().alias("text"))
        .mapInArrow(_count_tokens, "token binary, ending int, count long")
        .groupBy("token", "ending")
        .agg(F.sum("count").alias("count"))
    )
    common_tokens = _most_frequent_tokens(counts_df, max_broadcast_tokens)
    top_token_counts = common_tokens["count"][:OWN_SYMBOLS].to_numpy()
    top_token_stats = np.column_stack(
        [np.ones_like(top_token_counts), top_token_counts]
    )
    suffix_stats = np.zeros((ENDING_CLASSES, 2), np.int64)
    for suffix_class, *stats in (
        counts_df.groupBy("ending").agg(count("*"), F.sum("count")).collect()
    ):
        suffix_stats[suffix_class] = stats
    np.subtract.at(
        suffix_stats, common_tokens["ending"][:OWN_SYMBOLS].to_numpy(), top_token_stats
    )
    return _Vocabulary(
        counts_df, common_tokens, *np.vstack([suffix_stats, top_token_stats]).T
    )


def _encode(texts: pa.Array, common_tokens: pa.Table) -> pa.Array:
    """Return each text's symbol IDs, common-token aggregates and rare tokens to look up later."""
    tokens, offsets = _tokenize(texts)
    ranks = (
        pc.index_in(tokens, common_tokens["token"].cast(tokens.type))
        .fill_null(len(common_tokens))
        .to_numpy()
    )
    is_common = ranks < len(common_tokens)
    has_own_symbol = is_common & (ranks < OWN_SYMBOLS)
    symbols = np.where(
        has_own_symbol, ENDING_CLASSES + ranks, _suffix_classes(tokens)
    ).astype(_SYMBOL_DTYPE)
    counts = np.append(common_tokens["count"].to_numpy(), 0)[ranks]
    rare_indices = np.flatnonzero(~is_common)
    return struct_array(
        symbols=binary_array(symbols, offsets * _SYMBOL_DTYPE.itemsize),
        n_tokens=np.diff(offsets),
        n_known=segment_sums(is_common, offsets),
        log_counts=segment_sums(np.log10(counts + 1), offsets),
        rare_tokens=list_array(
            tokens.take(rare_indices), np.searchsorted(rare_indices, offsets)
        ),
    )


def _unpack_sequences(symbols: pa.Array) -> RaggedArray:
    data, offsets = flat_bytes(symbols)
    return RaggedArray(data.view(_SYMBOL_DTYPE), offsets // _SYMBOL_DTYPE.itemsize)


def baum_welch_step(
    model: HiddenMarkovModel, sequences_df: DataFrame
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration on a DataFrame with a single binary column of 16-bit symbols.

    Expected counts are pre-aggregated per partition, then summed across partitions in a shuffle.
    """
    shape = np.vstack(model).shape

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for block in block_slices(batch[0], _SYMBOL_BLOCK_BYTES):
                counts += model.expected_counts(_unpack_sequences(batch[0][block]))
        cell_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cell_indices, "count": counts.take(cell_indices)}
        )

    partial_counts_df = sequences_df.mapInArrow(
        compute_partition_counts, "cell long, count double"
    )
    cell_indices, sums = (
        partial_counts_df.groupBy("cell").sum("count").toArrow().columns
    )
    totals = np.zeros(shape)
    totals.put(cell_indices.to_numpy(), sums.to_numpy())
    return HiddenMarkovModel.from_counts(totals)


def _normalized_log10_likelihood(
    symbols: Column, model: HiddenMarkovModel, log_normalizers: np.ndarray
) -> Column:
    """Return each symbol sequence's log10 likelihood minus its symbols' log10 normalisers."""

    def score_block(block: pa.Array) -> pa.Array:
        sequences = _unpack_sequences(block)
        log_denominators = segment_sums(
            log_normalizers[sequences.values], sequences.offsets
        )
        return pa.array(model.log10_likelihoods(sequences) - log_denominators)

    return map_blocks(score_block, "double", symbols, block_bytes=_SYMBOL_BLOCK_BYTES)


def score_texts(
    docs: DataFrame,
    is_training: Column,
    states: int = 8,
    iterations: int = 4,
    persistence: float = 4.0,
    seed: int = 0,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and replace ``text`` with score columns.

    - ``n_tokens``, ``n_known``: the text's token count and how many of those occur in training;
    - ``train_tokens``: the total number of training tokens;
    - ``score``: the log10 probability of the full text under the hidden Markov model;
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing and one
      pseudocount for out-of-vocabulary tokens.

    Each Baum-Welch iteration scans all training rows, encoded as two bytes per token. Counts for up
    to ``max_broadcast_tokens`` common tokens are broadcast so that they do not become hot keys; all
    other counts are looked up with a join. With some initial ``persistence`` (self-transition
    bias), states converge to languages and topics within a few iterations. With none, they converge
    to word classes, which takes more iterations.

    A null or empty text consists of just the end-of-text token. Every row is counted and returned,
    including duplicates, and a null ``is_training`` is treated as false. With no training rows, all
    tokens are unknown and ``base_score`` is zero. Existing columns with an output column's name are
    overwritten. Empty input gives an empty result.
    """
    vocabulary = _build_vocabulary(docs.filter(is_training), max_broadcast_tokens)
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(vocabulary.common)
    row_id_col, is_training_col, encoded_col, rare_stats_col = (
        unique_column_name(docs, base_name)
        for base_name in ("row", "train", "code", "rare")
    )
    encoding = map_blocks(
        lambda texts: _encode(texts, broadcast_tokens.value),
        _ENCODED_SCHEMA,
        sanitized_text(),
        block_bytes=_TEXT_BLOCK_BYTES,
    )
    # Sort by length so that short texts share blocks, which then need few time steps.
    encoded_df = materialize(
        docs.withColumns({is_training_col: is_training, encoded_col: encoding})
        .drop("text")
        .sortWithinPartitions(f"{encoded_col}.n_tokens")
        .withColumn(row_id_col, monotonically_increasing_id())
    )

    model = HiddenMarkovModel.initial(
        vocabulary.count_per_symbol, states, persistence, seed
    )
    for _ in range(iterations):
        model = baum_welch_step(
            model, encoded_df.filter(is_training_col).select(f"{encoded_col}.symbols")
        )

    rare_tokens_df = encoded_df.select(
        row_id_col, explode(f"{encoded_col}.rare_tokens").alias("token")
    )
    rare_stats = expr(
        "struct(count(*) AS n_known, sum(log10(count + 1)) AS log_counts)"
    ).alias(rare_stats_col)
    rare_stats_df = (
        lookup(rare_tokens_df, vocabulary.counts, "token", "inner")
        .groupBy(row_id_col)
        .agg(rare_stats)
    )
    symbol_score = _normalized_log10_likelihood(
        col(f"{encoded_col}.symbols"), model, vocabulary.log10_masses()
    )
    token_stats = struct(
        *(f"{encoded_col}.{name}" for name in ("n_tokens", "n_known", "log_counts"))
    )
    scored_df = encoded_df.withColumns(
        {"score": symbol_score, encoded_col: token_stats}
    ).join(rare_stats_df, row_id_col, "left")

    n_known, log_counts = (
        col(f"{encoded_col}.{name}") + coalesce(f"{rare_stats_col}.{name}", lit(0))
        for name in ("n_known", "log_counts")
    )
    n_tokens = col(f"{encoded_col}.n_tokens")
    n_train_tokens = int(vocabulary.count_per_symbol.sum())
    unigram_normalizer = n_train_tokens + int(vocabulary.tokens_per_symbol.sum()) + 1
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "train_tokens": lit(n_train_tokens).cast("long"),
        "base_score": log_counts - n_tokens * math.log10(unigram_normalizer),
        "score": log_counts + col("score"),
    }
    return scored_df.withColumns(output_columns).drop(
        row_id_col, is_training_col, encoded_col, rare_stats_col
    )
