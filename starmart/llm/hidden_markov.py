"""A hidden Markov model over a fixed alphabet, vectorised across sequences.

The forward-backward recursions are scaled as in Rabiner, "A tutorial on hidden Markov models",
1989, to avoid underflow on long sequences. One matrix product advances every sequence in a block
by one symbol.

Long sequences are split into chunks that are batched the same way. Each chunk reduces to a transfer
matrix over the states, and chaining these matrices gives the exact forward and backward messages
at the chunk boundaries.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starmart.llm.blocks import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Pseudocount added to every expected count to avoid zero probabilities.
SMOOTHING = 0.01

MAX_CHUNK_SYMBOLS = 1_024


class _ByTime(NamedTuple):
    """Sequences packed in time-major order, with longer sequences first within each time step."""

    symbols: np.ndarray
    steps: list[slice]
    place_of_symbol: np.ndarray
    longest_first: np.ndarray

    @classmethod
    def of(cls, sequences: RaggedArray) -> "_ByTime":
        lengths = np.diff(sequences.offsets)
        time_indices = concat_ranges(np.zeros_like(lengths), lengths)
        step_offsets = lengths_to_offsets(np.bincount(time_indices))
        longest_first = np.argsort(-lengths, kind="stable")
        packed_indices = step_offsets[time_indices] + np.repeat(
            np.argsort(longest_first), lengths
        )
        symbols = np.empty(len(packed_indices), np.intp)
        symbols[packed_indices] = sequences.values
        steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
        return cls(symbols, steps, packed_indices, longest_first)


def _chunk_sequences(
    sequences: RaggedArray, chunk_size: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the chunks of all sequences and the indices of chunks that continue a previous one."""
    chunk_counts = -(-np.diff(sequences.offsets) // chunk_size)
    chunk_positions = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = (
        np.repeat(sequences.offsets[:-1], chunk_counts) + chunk_positions * chunk_size
    )
    return RaggedArray(
        sequences.values, np.append(starts, len(sequences.values))
    ), np.flatnonzero(chunk_positions)


class HiddenMarkovModel(NamedTuple):
    """HMM probabilities: ``start[state]``, ``transition[from, to]``, ``emission[symbol, state]``.

    Count matrices stack these three vertically, in that order, with one column per state.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Build the maximum-likelihood model from smoothed expected counts (the M-step)."""
        start, transition, emission = np.split(
            counts + SMOOTHING, [1, 1 + counts.shape[1]]
        )
        return cls(
            start[0] / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, n_states: int, persistence: float, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise a model by randomly perturbing the overall symbol frequencies per state.

        ``persistence`` controls the bias towards self-transitions.
        """
        noise = np.random.default_rng(seed).lognormal(
            size=(len(symbol_counts), n_states)
        )
        transition = 1 + persistence * n_states * np.eye(n_states)
        emission = symbol_counts[:, None] * noise / noise.sum(axis=1, keepdims=True)
        return cls.from_counts(np.vstack([np.ones(n_states), transition, emission]))

    def _transfers(
        self, chunks: RaggedArray, chunk_indices: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Compute the scaled transfer matrix of each selected chunk.

        Rows index the chunk's first state, and columns index the state after its last symbol.
        """
        lengths = np.diff(chunks.offsets)[chunk_indices]
        n_states = len(self.start)
        symbols = chunks.values[concat_ranges(chunks.offsets[chunk_indices], lengths)]
        packed = _ByTime.of(RaggedArray(symbols, lengths_to_offsets(lengths)))
        tiled_emission = np.tile(self.emission, n_states)
        transfers = np.tile(
            np.eye(n_states, dtype=self.start.dtype).ravel(), (len(chunk_indices), 1)
        )
        ones = np.ones((n_states * n_states, 1), transfers.dtype)
        for step in packed.steps:
            current = tiled_emission.take(packed.symbols[step], axis=0)
            active_transfers = transfers[: len(current)]
            current *= active_transfers
            current /= current.dot(ones)
            current.reshape(-1, n_states).dot(
                self.transition, out=active_transfers.reshape(-1, n_states)
            )
        ordered_indices = chunk_indices[packed.longest_first].tolist()
        return dict(
            zip(ordered_indices, transfers.reshape(-1, n_states, n_states), strict=True)
        )

    def _surroundings(
        self, chunks: RaggedArray, continuation_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward and backward messages at the first state of each chunk.

        Backward messages include the chunk itself and are only computed for continuation chunks.
        """
        transfers = self._transfers(
            chunks, np.union1d(continuation_indices - 1, continuation_indices)
        )
        forward_messages = np.tile(self.start, (len(chunks.offsets), 1))
        backward_messages = np.ones_like(forward_messages)
        for i in continuation_indices.tolist():
            message = forward_messages[i - 1].dot(transfers[i - 1])
            forward_messages[i] = message / message.sum()
        for i in reversed(continuation_indices.tolist()):
            message = transfers[i].dot(backward_messages[i + 1])
            backward_messages[i] = message / message.sum()
        return forward_messages, backward_messages

    def _forward(
        self, packed: _ByTime, forward_messages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the filtered state probabilities and scaling factors.

        Each scaling factor is the probability of a symbol given the preceding symbols.
        """
        filtered = self.emission.take(packed.symbols, axis=0)
        scales = np.empty((len(filtered), 1), filtered.dtype)
        ones = np.ones((len(self.start), 1), filtered.dtype)
        predicted = forward_messages[packed.longest_first]
        for step in packed.steps:
            current = filtered[step]
            current *= predicted[: len(current)]
            current /= current.dot(ones, out=scales[step])
            predicted = current.dot(self.transition)
        return filtered, scales

    def log10_likelihoods(
        self, sequences: RaggedArray, chunk_size: int = MAX_CHUNK_SYMBOLS
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths.

        ``chunk_size``, the maximum number of symbols per chunk, only affects performance.
        """
        chunks, continuation_indices = _chunk_sequences(sequences, chunk_size)
        forward_messages, _ = self._surroundings(chunks, continuation_indices)
        packed = _ByTime.of(chunks)
        _, scales = self._forward(packed, forward_messages)
        return segment_sums(
            np.log10(scales.take(packed.place_of_symbol)), sequences.offsets
        )

    def expected_counts(
        self, sequences: RaggedArray, chunk_size: int = MAX_CHUNK_SYMBOLS
    ) -> np.ndarray:
        """Compute the expected start, transition and emission counts (the E-step).

        Sequences must be non-empty. Single precision halves memory use and is sufficient because
        the probabilities are only summed.
        """
        model = HiddenMarkovModel(*(probs.astype(np.float32) for probs in self))
        chunks, continuation_indices = _chunk_sequences(sequences, chunk_size)
        forward_messages, backward_messages = model._surroundings(
            chunks, continuation_indices
        )
        packed = _ByTime.of(chunks)
        posterior, scales = model._forward(packed, forward_messages)
        evidence = model.emission.take(packed.symbols, axis=0)
        evidence /= scales
        transposed_transition = model.transition.T.copy()

        def step_backward(
            next_evidence: np.ndarray, indices: np.ndarray | slice
        ) -> np.ndarray:
            """Apply the backward update in place at ``indices`` and return state-pair weights."""
            step_weights = posterior[indices].T.dot(next_evidence)
            beta = next_evidence.dot(transposed_transition)
            posterior[indices] *= beta
            evidence[indices] *= beta
            return step_weights

        boundary_indices = packed.place_of_symbol[
            chunks.offsets[continuation_indices] - 1
        ]
        normalizers = (
            posterior[boundary_indices]
            * backward_messages[continuation_indices].dot(transposed_transition)
        ).sum(axis=1, keepdims=True)
        pair_weights = step_backward(
            backward_messages[continuation_indices] / normalizers, boundary_indices
        ).astype(np.float64)
        for step, previous_step in pairwise(reversed(packed.steps)):
            next_evidence = evidence[step]
            pair_weights += step_backward(
                next_evidence,
                slice(previous_step.start, previous_step.start + len(next_evidence)),
            )

        emission_counts = [
            np.bincount(packed.symbols, probs, len(self.emission))
            for probs in posterior.T
        ]
        start_indices = packed.place_of_symbol[sequences.offsets[:-1]]
        start_counts = posterior[start_indices].sum(axis=0, dtype=np.float64)
        return np.vstack(
            [
                start_counts,
                pair_weights * self.transition,
                np.column_stack(emission_counts),
            ]
        )
