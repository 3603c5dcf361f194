"""Readers for the vocabulary files of public tokenizers."""

import base64
import math
import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SENTENCE_PIECES = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Capped because a vocabulary is sent to every executor. The largest public ones are a few MB.
MAX_FILE_BYTES = 64 << 20


def _read_file_bytes(path: str) -> bytes:
    """Read a file as bytes, resolving relative paths against ``TOKENIZER_DIR``."""
    file_path = Path(os.environ.get("TOKENIZER_DIR", "")) / path
    if file_path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file_path} is too large for a vocabulary")
    return file_path.read_bytes()


def read_ranks(path: str = BYTE_BPE_RANKS) -> dict[bytes, int]:
    """Read a tiktoken file into a token-to-ID mapping. Lower IDs are earlier merges."""
    entries = (line.split() for line in _read_file_bytes(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def read_piece_scores(path: str = SENTENCE_PIECES) -> dict[str, float]:
    """Read the log probability of each non-special piece in a SentencePiece model.

    Whitespace markers are replaced with spaces. Unigram models store log probabilities directly.
    BPE models store integer scores that only rank pieces by frequency, so their probabilities are
    estimated from those ranks using Zipf's law.
    """
    model = SentencePieceProcessor(model_proto=_read_file_bytes(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }
