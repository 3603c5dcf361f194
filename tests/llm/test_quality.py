"""Test that quality metrics are exact and weighted rule votes separate prose from junk."""

import re
from collections import Counter
from random import Random

import pytest

from starmart.llm import jobs
from starmart.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from starmart.llm.quality import drop_low_quality, judge_quality, text_measures
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    enumerate_texts,
    prose,
    generate_random_strings,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text)


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def junk(seed):
    # Generate one of three kinds of synthetic low-quality text.
    words = prose(seed).split()
    return (" | ".join(words), "### ".join(words), "!! ".join(words).upper())[seed % 3]


@pytest.mark.side_by_side
def test_base_metrics_match_reference(spark, any_corpus):
    rows = read_stored_rows(any_corpus, "documents", "doc_id", "text")
    verdicts = jobs.quality_verdicts(spark, any_corpus)
    expected = [(doc_id, *compute_base_metrics(text or "")) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_rows(verdicts, "doc_id", *BASE_METRIC_COLUMNS), expected
    )
    assert verdicts.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_metrics_handle_overlapping_ngrams_and_threshold_boundaries(spark):
    filler = [f"w{n}" for n in range(40)]
    texts = generate_random_strings(["a ", "a ", "b ", "b\n", "<é> ", "\n"], 400, 60)
    texts += [" ".join([*"abcde", *filler[start:], *"abcde"]) for start in (0, 1)]
    texts += [" ".join(filler[:9]), " ".join(filler[:10])]
    result = judge_quality(make_documents_df(spark, enumerate_texts(texts)))
    actual = collect_sorted_rows(result, "doc_id", *BASE_METRIC_COLUMNS)
    assert actual == [(n, *compute_base_metrics(text)) for n, text in enumerate(texts)]
    assert [row[-1] for row in actual[-4:]] == [False, True, True, False]


def test_computes_additional_text_metrics(spark):
    docs = make_documents_df(spark, [(1, "Él dijo dijo: NO!! | 42 -- fin\n\nfin")])
    metrics = docs.select(text_measures(docs.text)).first()[0].asDict()
    assert (
        metrics.items() >= {"n_words": 9, "n_lines": 2, "n_distinct_words": 8}.items()
    )
    assert metrics.items() >= {"n_stutters": 1, "n_marks": 6, "n_capitals": 3}.items()
    assert metrics.items() >= {"n_punctuation_runs": 2, "n_lone_marks": 2}.items()


def test_verdicts_agree_with_held_out_labels(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet").selectExpr(
        "doc_id", "quality = 1"
    )
    verdicts = jobs.quality_verdicts(spark, large_dir).filter("NOT base_failed")
    labelled = verdicts.join(labels.toDF("doc_id", "good"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labelled, "good", "kept"))
    assert confusion_matrix[True, False] < 0.002 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] < 0.03 * confusion_matrix[False, False]


@pytest.mark.parametrize(
    ("good", "bad"), [(200, 0), (200, 30), (10, 200), (0, 30), (1, 1)]
)
@pytest.mark.side_by_side
def test_drops_only_low_quality_documents_regardless_of_class_balance(spark, good, bad):
    texts = [*map(prose, range(good)), *map(junk, range(bad))]
    filtered = drop_low_quality(make_documents_df(spark, enumerate_texts(texts)))
    assert collect_sorted_rows(filtered, "doc_id") == [(n,) for n in range(good)]


def test_single_failing_rule_is_outvoted(spark):
    text_with_prices = f"{prose(0)} " + " ".join(f"for ${n}" for n in range(12))
    texts = [text_with_prices, *map(prose, range(100)), *map(junk, range(20))]
    row = (
        judge_quality(make_documents_df(spark, enumerate_texts(texts)))
        .filter("doc_id = 0")
        .first()
    )
    assert row.votes.count(BAD) == 1 and row.kept


def test_label_model_recovers_accuracies_without_labels():
    rng, counts = Random(0), Counter()
    accuracy_on_good = (0.99, 0.955, 0.96, 0.98, 0.97)
    accuracy_on_bad = (0.7, 0.3, 0.6, 0.75, 0.5)
    for _ in range(60_000):
        label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        counts[tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)] += 1
    model = fit_label_model(counts, 5)
    assert model.share_of_good == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.005)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, prose(1))]), "kept", "n_words"
    )
    assert drop_low_quality(docs).collect() == docs.collect()
    result = judge_quality(docs)
    assert collect_sorted_rows(result, "kept", "n_words") == [(True, 80)]
    assert_conflicting_columns_preserved(result)
