"""Test that pre-tokenization matches the reference regex and token IDs match tiktoken."""

import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, jobs
from starmart.llm.byte_bpe import decode_ids, encode_texts
from starmart.llm.characters import code_points
from starmart.llm.pre_tokenizer import PreTokenizer
from starmart.llm.vocabularies import read_ranks
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    checksum,
    make_documents_df,
    enumerate_texts,
    generate_random_strings,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ALPHABET = [*"'''strevmlldS   \n\t\xa0\x1c1½!é漢😀\u0301"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def encode(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_pre_tokenizer_matches_reference_regex():
    texts = generate_random_strings(ALPHABET, 30_000, 12)
    characters = code_points(pa.array(texts))
    expected = [
        offset + match.start()
        for text, offset in zip(texts, characters.offsets, strict=False)
        for match in regex.finditer(PATTERN, text)
    ]
    assert PreTokenizer().piece_starts(characters).tolist() == expected


@pytest.mark.side_by_side
def test_round_trip_checksums_match_tiktoken(spark, any_corpus, encode):
    expected = [
        (
            doc_id,
            len(ids),
            checksum(ids),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in read_stored_rows(any_corpus, "documents", "doc_id", "text")
        for ids in [encode(text or "")]
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, any_corpus).collect(), expected)


def test_ids_match_tiktoken_across_unicode_with_small_cache(
    spark, ranks, encode, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "_CACHED_PIECES", 3)
    points = [point for point in range(0x20000) if not 0xD800 <= point < 0xE000]
    texts = [
        *generate_random_strings(ALPHABET, 500),
        "".join(f"{chr(p)}'s" for p in points),
        "<|endoftext|>",
    ]
    encoded = encode_texts(
        make_documents_df(spark, enumerate_texts(texts)), ranks, offsets=False
    )
    assert collect_sorted_rows(encoded, "doc_id", "token_ids") == enumerate_texts(
        map(encode, texts)
    )


def test_offsets_map_token_slice_to_source_bytes(spark, ranks):
    text = "Grüße, 世界! It's 😀 time."
    docs = with_conflicting_columns(
        make_documents_df(spark, [(0, "first"), (1, text)]).coalesce(1), "token_ids"
    )
    encoded = encode_texts(docs, ranks).filter("doc_id = 1")
    decoded_slice_col = decode_ids(F.slice("token_ids", 3, 6), ranks)
    offsets, decoded = encoded.select("token_offsets", decoded_slice_col).first()
    assert offsets[0] == 0 and decoded == text.encode()[offsets[2] : offsets[8]]
    assert_conflicting_columns_preserved(encoded)


def test_decode_handles_empty_input_and_rejects_unknown_ids(spark, ranks):
    def decode(*id_lists):
        df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
        return collect_sorted_rows(df.select(decode_ids(df.ids, ranks)))

    assert decode(None, [], [ranks[b"a"]]) == [(b"",), (b"",), (b"a",)]
    for ids in ([len(ranks)], [None]):
        with pytest.raises(PythonException):
            decode(ids)
