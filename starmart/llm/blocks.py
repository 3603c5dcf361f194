"""Vectorized processing of a task's texts in size-limited blocks.

A block concatenates whole texts, so one NumPy call processes all of them. Texts are never split:
one that exceeds the block size gets its own block.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 19

# An odd multiplier, so that it has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class RaggedArray(NamedTuple):
    """Concatenated sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


def flat_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of a string or binary array."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by slicing ``data`` at ``offsets``."""
    if len(offsets) == 0:
        return pa.array([], pa.large_binary())
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges."""
    output_starts = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_starts, lengths) + np.arange(lengths.sum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence; empty sequences sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values within each sequence."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


class SliceHashes:
    """Polynomial rolling hashes modulo 2^64, computed in constant time for any slice."""

    def __init__(self, values: np.ndarray) -> None:
        weighted = np.cumprod(np.broadcast_to(np.uint64(_BASE), len(values) + 1))
        weighted[1:] *= values
        self._prefixes = np.cumsum(weighted, out=weighted)
        self._unshift = np.cumprod(
            np.broadcast_to(np.uint64(_BASE_INVERSE), len(values) + 1)
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash the given slices. Equal slices hash equally, regardless of position or sequence."""
        hashes = (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]
        return hashes ^ (hashes >> np.uint64(29))


def block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield slices of at most ``block_bytes`` of text; an oversized text gets its own slice."""
    offsets = flat_bytes(texts).offsets
    start = 0
    while start < len(texts):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def map_blocks(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *others: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to each block of ``text`` and ``others`` through an Arrow UDF.

    Only these columns are transferred out of the JVM. ``text`` must not contain nulls.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for block in block_slices(arrays[0], block_bytes):
                yield func(*(array[block] for array in arrays))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(process_batches, result_type).asNondeterministic()(text, *others)
