"""Token counting for unigram tokenizers, without materializing the tokens.

A unigram tokenizer (Kudo, "Subword regularization", 2018) picks the most probable segmentation of a
text into vocabulary pieces. The best segmentation of a prefix does not depend on what follows, so
the distinct pre-tokens of a block are stored in a trie, the Viterbi forward score is computed once
per node, and each pre-token's count is reused for all its occurrences. No shuffle is required.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, octet_length, replace, when

from starmart.llm.blocks import (
    RaggedArray,
    binary_array,
    flat_bytes,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    segment_sums,
)
from starmart.llm.columns import sanitized_text, with_struct_fields
from starmart.llm.vocabularies import SPACE_MARK

# Byte fallback: an out-of-vocabulary byte is one token, scored this far below the rarest piece.
FALLBACK_PENALTY = 10.0

_BLOCK_BYTES = 1 << 21
_ROOT = 0

# One vectorized step costs as much as advancing this many pre-tokens by a byte in a Python loop.
_BRANCH_THRESHOLD = 16


class UnigramCounter:
    """Count tokens with a Viterbi search over a byte-level trie of vocabulary pieces.

    Costs are complex numbers: the real part is the negative log probability and the imaginary part
    is the token count. NumPy adds both parts and compares them lexicographically, so ties go to the
    segmentation with fewer tokens. Scores are rounded to single precision, which makes sums exact.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        fallback_score = min(scores.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {piece.encode(): score for piece, score in scores.items() if piece}
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        # This ordering keeps the edges sorted and makes edge n lead to state n + 1.
        states = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        state_ids = {prefix: state for state, prefix in enumerate(states)}
        self._edges = np.array(
            [state_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in states[1:]]
        )
        state_scores = np.array(
            [pieces.get(prefix, -np.inf) for prefix in states], np.float32
        )
        self._piece_cost = 1j - state_scores.astype(np.float64)
        self._adjacent = np.zeros((256, 256), bool)
        for prefix in states[257:]:
            self._adjacent[prefix[-2], prefix[-1]] = True

    def _pre_token_starts(self, texts: RaggedArray) -> np.ndarray:
        """Find offsets no piece can span, such as word starts. Splitting there preserves counts."""
        is_start = np.ones(len(texts.values) + 1, bool)
        is_start[1:-1] = ~self._adjacent[texts.values[:-1], texts.values[1:]]
        is_start[texts.offsets] = True
        return np.flatnonzero(is_start)

    @cached_property
    def _steps(self) -> dict[int, tuple[int, float]]:
        """Map each vocabulary edge to its target state and the cost of ending a piece there."""
        targets = enumerate(self._piece_cost.real[1:].tolist(), 1)
        return dict(zip(self._edges.tolist(), targets, strict=True))

    def _follow_branch(
        self, states: np.ndarray, costs: np.ndarray, suffix: bytes
    ) -> complex:
        """Return the forward cost after consuming ``suffix`` from the given partial matches."""
        active_matches = list(zip(states.tolist(), costs.tolist(), strict=True))
        for byte in suffix:
            next_matches, candidate_costs = [], []
            for state, cost in active_matches:
                if transition := self._steps.get(state * 256 + byte):
                    next_matches.append((transition[0], cost))
                    candidate_costs.append((cost.real + transition[1], cost.imag + 1))
            active_matches = [(_ROOT, complex(*min(candidate_costs))), *next_matches]
        return active_matches[0][1]

    def _terminal_costs(self, pre_tokens: RaggedArray) -> np.ndarray:
        """Compute each pre-token's best segmentation cost, building their trie breadth-first.

        Each node tracks its active partial matches: the vocabulary state of each, and the forward
        cost of the ancestor where it started. The last few branches can be very deep, as in a long
        run of one character, so they are traversed one at a time.
        """
        data, offsets = pre_tokens
        final_costs = np.zeros(len(offsets) - 1, complex)
        pending = np.arange(len(final_costs))
        nodes = np.zeros(len(final_costs), np.int64)
        positions = offsets[:-1]
        active_offsets = np.array([0, 1])
        active_states = np.array([_ROOT])
        active_costs = np.array([0j])
        while len(pending) > _BRANCH_THRESHOLD:
            branches, nodes = np.unique(
                nodes * 256 + data[positions], return_inverse=True
            )
            parents, branch_bytes = np.divmod(branches, 256)
            parent_match_counts = np.diff(active_offsets)[parents]
            source_indices = concat_ranges(active_offsets[parents], parent_match_counts)
            branch_indices = np.repeat(np.arange(len(branches)), parent_match_counts)

            edge_keys = (
                active_states[source_indices] * 256 + branch_bytes[branch_indices]
            )
            states = np.searchsorted(self._edges, edge_keys, "right")
            has_edge = self._edges[states - 1] == edge_keys
            states = states[has_edge]
            costs = active_costs[source_indices[has_edge]]
            match_counts = np.bincount(branch_indices[has_edge])
            group_starts = lengths_to_offsets(match_counts)[:-1]
            forward_costs = np.minimum.reduceat(
                costs + self._piece_cost[states], group_starts
            )

            active_offsets = lengths_to_offsets(match_counts + 1)
            active_states = np.insert(states, group_starts, _ROOT)
            active_costs = np.insert(costs, group_starts, forward_costs)

            is_done = positions + 1 == offsets[pending + 1]
            final_costs[pending[is_done]] = forward_costs[nodes[is_done]]
            pending = pending[~is_done]
            nodes = nodes[~is_done]
            positions = positions[~is_done] + 1
        for index, node, position in zip(pending, nodes, positions, strict=True):
            span = slice(active_offsets[node], active_offsets[node + 1])
            suffix = data[position : offsets[index + 1]].tobytes()
            final_costs[index] = self._follow_branch(
                active_states[span], active_costs[span], suffix
            )
        return final_costs

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count and log probability of each text's best segmentation."""
        text_bytes = flat_bytes(texts)
        starts = self._pre_token_starts(text_bytes)
        pre_tokens = binary_array(text_bytes.values, starts).dictionary_encode()
        costs = self._terminal_costs(flat_bytes(pre_tokens.dictionary))
        pre_token_offsets = np.searchsorted(starts, text_bytes.offsets)
        totals = segment_sums(costs[pre_tokens.indices.to_numpy()], pre_token_offsets)
        return struct_array(
            n_tokens=totals.imag.astype(np.int64), log_probability=0 - totals.real
        )


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_tokens`` and the tokens' ``log_probability`` for the full ``text`` of each row.

    ``scores`` maps each piece to its natural log probability. As in SentencePiece, a leading space
    is added and whitespace markers are treated as spaces; no other normalization is applied.

    Null or empty text has no tokens and a log probability of zero. Ties go to fewer tokens. Rows
    are processed independently, so other columns may contain nulls or duplicates. Columns that
    share a name with an output column are overwritten. Empty input returns an empty result.
    """
    normalized = concat(lit(" "), replace(sanitized_text(), lit(SPACE_MARK), lit(" ")))
    text = when(octet_length("text") > 0, normalized).otherwise("")
    result_type = "n_tokens long, log_probability double"
    return with_struct_fields(
        docs,
        map_blocks(
            UnigramCounter(scores).count, result_type, text, block_bytes=_BLOCK_BYTES
        ),
    )
