"""Test token counts against a reference Viterbi search over each full text."""

import math
import os

import pytest
from sentencepiece import SentencePieceProcessor

from starmart.llm import jobs
from starmart.llm.token_counts import FALLBACK_PENALTY, count_tokens
from starmart.llm.vocabularies import SENTENCE_PIECES, read_piece_scores
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    enumerate_texts,
    generate_random_strings,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows


def make_reference_tokenizer(scores):
    max_piece_len = max(map(len, scores))
    fallback_score = min(scores.values()) - FALLBACK_PENALTY

    def score_best_segmentation(text):
        text = f" {text}".replace("▁", " ") if text else ""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            n_bytes = len(text[end - 1].encode())
            candidates = [
                (best[-1][0] - n_bytes * fallback_score, best[-1][1] + n_bytes)
            ]
            for start in range(max(end - max_piece_len, 0), end):
                if text[start:end] in scores:
                    candidates.append(
                        (best[start][0] - scores[text[start:end]], best[start][1] + 1)
                    )
            best.append(min(candidates))
        return best[-1][1], -best[-1][0]

    return score_best_segmentation


@pytest.mark.side_by_side
def test_counts_match_reference_tokenizer(spark, any_corpus):
    tokenizer = make_reference_tokenizer(read_piece_scores())
    rows = read_stored_rows(any_corpus, "documents", "doc_id", "text")
    expected = [(doc_id, tokenizer(text)[0]) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_rows(jobs.token_counts(spark, any_corpus), "doc_id", "n_tokens"),
        expected,
    )


def test_handles_ties_unknown_characters_and_cross_word_pieces(spark):
    scores = {
        "a": -1.0,
        "b": -2.0,
        "ab": -3.0,
        "bab": -4.5,
        "aab": -4.5,
        " ": -1.0,
        "a é": -0.5,
    }
    texts = generate_random_strings([*"aaabb é▁😀"], 500)
    result = count_tokens(
        with_conflicting_columns(
            make_documents_df(spark, enumerate_texts(texts)), "n_tokens"
        ),
        scores,
    )
    expected = [
        (n, *make_reference_tokenizer(scores)(text)) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "n_tokens", "log_probability") == expected
    )
    assert_conflicting_columns_preserved(result)


def test_long_texts_without_whitespace_match_reference(spark):
    scores = read_piece_scores()
    texts = [
        "a" * 50_000,
        "a" * 50_000 + "nd",
        "=" * 30_001,
        *generate_random_strings("acgt", 40, 5_000),
    ]
    result = count_tokens(
        make_documents_df(spark, enumerate_texts(texts)).coalesce(1), scores
    )
    rows = collect_sorted_rows(result, "doc_id", "n_tokens", "log_probability")
    for row, (n_tokens, log_probability) in zip(
        rows, map(make_reference_tokenizer(scores), texts), strict=True
    ):
        assert row[1:] == (n_tokens, pytest.approx(log_probability))


def test_scores_are_normalized_and_counts_approximate_sentencepiece(spark, small_dir):
    assert sum(map(math.exp, read_piece_scores().values())) == pytest.approx(1)
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], SENTENCE_PIECES)
    )
    expected = sum(
        len(tokenizer.encode(text))
        for (text,) in read_stored_rows(small_dir, "documents", "text")
    )
    actual = jobs.token_counts(spark, small_dir).groupBy().sum("n_tokens").first()[0]
    assert actual == pytest.approx(expected, rel=0.05)
