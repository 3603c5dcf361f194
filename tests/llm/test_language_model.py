"""Test that counts are exact, probabilities sum to 1, and training improves held-out scores."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import jobs, language_model
from starmart.llm.blocks import RaggedArray, lengths_to_offsets
from starmart.llm.hidden_markov import MAX_CHUNK_SYMBOLS, HiddenMarkovModel
from starmart.llm.language_model import baum_welch_step, score_texts
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    enumerate_texts,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows

SEQUENCES = [[0, 1, 1], [2], [3, 0, 2, 2, 1], [1, 3, 0]]
MODEL = HiddenMarkovModel.from_counts(np.random.default_rng(1).random((1 + 3 + 4, 3)))


def flatten_sequences(sequences):
    return RaggedArray(
        np.concatenate(sequences), lengths_to_offsets([len(seq) for seq in sequences])
    )


def by_trying_all_paths(symbols):
    probabilities = np.vstack(MODEL)
    counts = np.zeros((8, 3))
    total = 0.0
    for path in product(range(3), repeat=len(symbols)):
        indices = [(0, path[0]), *((1 + a, b) for a, b in pairwise(path))]
        indices += [
            (4 + symbol, state) for symbol, state in zip(symbols, path, strict=True)
        ]
        path_prob = math.prod(probabilities[index] for index in indices)
        total += path_prob
        for index in indices:
            counts[index] += path_prob
    return math.log10(total), counts / total


@pytest.mark.parametrize("stretch", [1, 2, 3, MAX_CHUNK_SYMBOLS])
def test_forward_backward_matches_brute_force(stretch):
    likelihoods, counts = zip(*map(by_trying_all_paths, SEQUENCES), strict=True)
    sequences = flatten_sequences(SEQUENCES)
    assert MODEL.log10_likelihoods(sequences, stretch) == pytest.approx(
        likelihoods, rel=1e-12
    )
    assert MODEL.expected_counts(sequences, stretch) == pytest.approx(
        sum(counts), rel=1e-5
    )


@pytest.mark.parametrize("sharpness", [1, 10**12])
def test_chunking_preserves_results_even_with_slow_mixing(sharpness):
    counts = np.vstack([np.ones(3), sharpness * np.eye(3), sharpness * np.eye(4, 3)])
    model = HiddenMarkovModel.from_counts(counts)
    rng = np.random.default_rng(0)
    lengths = [
        20_000,
        1,
        MAX_CHUNK_SYMBOLS,
        MAX_CHUNK_SYMBOLS + 1,
        2 * MAX_CHUNK_SYMBOLS,
    ]
    sequences = flatten_sequences([rng.integers(4, size=length) for length in lengths])
    for method, tolerance in (
        (model.log10_likelihoods, 1e-12),
        (model.expected_counts, 1e-3),
    ):
        unchunked = method(sequences, max(lengths))
        assert method(sequences) == pytest.approx(unchunked, rel=tolerance, abs=1e-6)


def test_distributed_baum_welch_matches_local_and_improves_likelihood(spark):
    rows = [(np.array(seq, "<u2").tobytes(),) for seq in SEQUENCES * 5]
    updated_model = baum_welch_step(
        MODEL, spark.createDataFrame(rows, "symbols binary").repartition(7)
    )
    local_model = HiddenMarkovModel.from_counts(
        MODEL.expected_counts(flatten_sequences(SEQUENCES * 5))
    )
    assert np.vstack(updated_model) == pytest.approx(np.vstack(local_model), rel=1e-5)
    before, after = (
        m.log10_likelihoods(flatten_sequences(SEQUENCES)).sum()
        for m in (MODEL, updated_model)
    )
    assert after > before


@pytest.mark.side_by_side
def test_base_scores_match_smoothed_unigram_model(spark, any_corpus):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2,
            [*text.lower().split(), None],
        )
        for doc_id, raw_text in read_stored_rows(
            any_corpus, "documents", "doc_id", "text"
        )
        for text in [(raw_text or "").encode()]
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_score,
        )
        for doc_id, held_out, tokens in rows
        for base_score in [
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        ]
    ]
    scores = jobs.language_scores(spark, any_corpus).collect()
    assert_same_rows([row[:-1] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    held_out = jobs.language_scores(spark, small_dir).filter("held_out")
    base_score, score = held_out.groupBy().sum("base_score", "score").first()
    assert score > base_score


def test_model_learns_word_order(spark):
    rng = Random(0)
    word_classes = (["the", "a"], ["cat", "dog", "bird"], ["sees", "hears"])
    texts = [
        " ".join(rng.choice(words) for words in word_classes * 10) for _ in range(200)
    ]
    texts[1] = " ".join(reversed(texts[0].split()))
    docs = make_documents_df(spark, enumerate_texts(texts))
    scored = score_texts(docs, col("doc_id") > 1, iterations=12, persistence=0)
    original_row, reversed_row = collect_sorted_rows(
        scored, "doc_id", "base_score", "score"
    )[:2]
    assert original_row[1] == pytest.approx(reversed_row[1])
    assert original_row[2] > original_row[1] + 5 > reversed_row[2] + 10


def test_first_token_probabilities_sum_to_one_with_small_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "OWN_SYMBOLS", 1)
    monkeypatch.setattr(language_model, "ENDING_CLASSES", 1)
    rows = enumerate_texts(
        ["", "a", "b", "xcde", "ycde", "unseen", "a a a a b b xcde ycde ycde"]
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows), "score")
    scored = score_texts(docs, col("doc_id") == 6, states=1, max_broadcast_tokens=3)
    eos_score, *word_scores = (
        score for _, score in collect_sorted_rows(scored, "doc_id", "score")[:6]
    )
    assert 10**eos_score + sum(
        10 ** (score - eos_score) for score in word_scores
    ) == pytest.approx(1)
    assert collect_sorted_rows(scored, "doc_id", "n_known") == enumerate_texts(
        [1, 2, 2, 2, 2, 1, 10]
    )
    assert_conflicting_columns_preserved(scored)


def test_all_tokens_are_unknown_without_training_rows(spark):
    scored = score_texts(
        make_documents_df(spark, [(1, "a b")]), lit(None).cast("boolean")
    ).first()
    assert (
        scored.n_tokens,
        scored.n_known,
        scored.train_tokens,
        scored.base_score,
    ) == (3, 0, 0, 0)
    assert math.isfinite(scored.score)
