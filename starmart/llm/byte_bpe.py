"""Byte-level BPE encoding and decoding, with token ids that match tiktoken.

Both run in a single pass with no shuffle. Each block of texts is pre-tokenized into pieces at once,
BPE merges run once per distinct piece, and each text's ids are gathered from those results.
"""

from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starmart.llm.blocks import (
    RaggedArray,
    binary_array,
    flat_bytes,
    list_array,
    map_blocks,
    struct_array,
)
from starmart.llm.characters import code_points
from starmart.llm.columns import sanitized_text, with_struct_fields
from starmart.llm.pre_tokenizer import PreTokenizer

# Together these limits keep each task's cache under about 100 MB.
_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 32

_BLOCK_BYTES = 1 << 20
_ID_BYTES = 4


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece as token ids by merging adjacent pairs, lowest rank first, leftmost on ties.

    Merge candidates are kept in a heap, so this is ``O(n log n)`` in the length of the piece.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # end_of maps a part's start offset to its end (0 if none starts there); start_of is the reverse.
    end_of = list(range(1, size + 1))
    start_of = list(range(-1, size))
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(piece[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, right = heappop(heap)
        middle = end_of[left]
        if left < middle < right and end_of[middle] == right:
            end_of[left], end_of[middle], start_of[right] = right, 0, left
            if (
                left > 0
                and (rank := get_rank(piece[start_of[left] : right])) is not None
            ):
                heappush(heap, (rank, start_of[left], right))
            if (
                right < size
                and (rank := get_rank(piece[left : end_of[right]])) is not None
            ):
                heappush(heap, (rank, left, end_of[right]))
    return [ranks[piece[start:end]] for start, end in enumerate(end_of) if end]


class _MergeCache(dict):
    """Cache of each piece's token ids, packed as bytes. Computed on a miss; cleared when full."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        super().__init__()
        self._ranks = dict(ranks)

    def __missing__(self, piece: bytes) -> bytes:
        packed_ids = array("i", merge_pairs(piece, self._ranks)).tobytes()
        if len(self) >= _CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self[piece] = packed_ids
        return packed_ids


def _encode(
    texts: pa.Array, pre_tokenizer: PreTokenizer, cache: _MergeCache
) -> RaggedArray:
    data, text_offsets = flat_bytes(texts)
    character_starts = np.flatnonzero(data & 0xC0 != 0x80)
    starts = character_starts[pre_tokenizer.piece_starts(code_points(texts))]
    pieces = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
    packed_ids = pa.array(
        [cache[piece] for piece in distinct_pieces], pa.large_binary()
    )
    ids, piece_offsets = flat_bytes(packed_ids.take(pieces.indices))
    first_pieces = np.searchsorted(starts, text_offsets)
    return RaggedArray(ids.view(np.int32), piece_offsets[first_pieces] // _ID_BYTES)


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )


def _ids_to_bytes(ids: pa.Array | np.ndarray, tokens: pa.Array) -> RaggedArray:
    """Look up the bytes of each token id and return them as a ragged array."""
    token_bytes = tokens.take(ids)
    if token_bytes.null_count:
        raise ValueError("an id is null or not in the vocabulary")
    return flat_bytes(token_bytes)


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``, treating special tokens as ordinary text.

    If ``offsets`` is set, ``token_offsets`` holds each token's starting byte offset, so any token
    span can be mapped back to the source text. If ``decoded`` is set, the ids are decoded in the
    same pass into the binary column ``decoded``, for verifying a lossless round trip.

    Null or empty text yields no tokens. Rows are encoded independently, so other columns may hold
    nulls or duplicates. Existing columns with an output column's name are overwritten. Empty input
    returns an empty result.
    """
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")
    pre_tokenizer = PreTokenizer()
    cache = _MergeCache(ranks)
    tokens = _tokens_by_id(ranks)
    field_types = {"token_ids": "array<int>"}
    if offsets:
        field_types["token_offsets"] = "array<int>"
    if decoded:
        field_types["decoded"] = "binary"

    def encode_block(texts: pa.Array) -> pa.Array:
        ids, id_offsets = _encode(texts, pre_tokenizer, cache)
        data, token_starts = _ids_to_bytes(ids, tokens)
        text_starts = token_starts[id_offsets]
        relative_starts = token_starts[:-1] - np.repeat(
            text_starts[:-1], np.diff(id_offsets)
        )
        results = {
            "token_ids": list_array(ids, id_offsets),
            "token_offsets": list_array(relative_starts, id_offsets),
            "decoded": binary_array(data, text_starts),
        }
        return struct_array(**{name: results[name] for name in field_types})

    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in field_types.items()
    )
    return with_struct_fields(
        docs,
        map_blocks(
            encode_block, result_type, sanitized_text(), block_bytes=_BLOCK_BYTES
        ),
    )


def decode_ids(token_ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to bytes. A null array yields empty bytes; an unknown id raises an error.

    The result is binary because a slice of a text's tokens may start or end mid-character.
    """
    tokens = _tokens_by_id(ranks)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        data, token_starts = _ids_to_bytes(id_lists.flatten(), tokens)
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        return binary_array(data, token_starts[np.append(0, ends)])

    return arrow_udf(decode_batch, "binary")(token_ids)
