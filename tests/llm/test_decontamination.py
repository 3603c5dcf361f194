"""Test that benchmark contamination is detected with no false negatives or false positives."""

import numpy as np
import pytest

from starmart.llm import blocks, jobs
from starmart.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    make_documents_df,
    enumerate_texts,
    generate_random_strings,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows

QUESTION = "Which of the two rivers that meet in Lyon is the longer one?"
BENCHMARK_ITEMS = [(10, QUESTION), (9, "Größe zwei"), (2, "?!")]
TEXTS = [
    "Nothing here: which of the two rivers that meet in Lyon?",
    "😀 WHICH of the two_rivers,\nthat meet in Lyon is wide? Größe: zwei.",
    "GRÖßE zwei, größe zweifach, größe",
    "zwei",
    None,
]
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "hit_spans", "clean_text")


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        make_documents_df(spark, BENCHMARK_ITEMS, "item_id"), "window"
    )


@pytest.mark.side_by_side
def test_benchmark_overlap_matches_reference_sql(spark, any_corpus):
    assert_matches_sql(
        jobs.benchmark_overlap(spark, any_corpus), "benchmark_overlap", any_corpus
    )


def test_reports_contaminated_spans_and_item_ids(spark, benchmark):
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate_texts(TEXTS)).coalesce(1), "n_hit"
    )
    result = find_contamination(docs, benchmark)
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        (0, 11, 0, [], [], TEXTS[0]),
        (1, 14, 12, ["10", "9"], [(2, 47, 1, 10), (54, 65, 12, 2)], "😀  wide? ."),
        (2, 5, 0, [], [], TEXTS[2]),
        (3, 1, 0, [], [], "zwei"),
        (4, 0, 0, [], [], None),
    ]
    assert_conflicting_columns_preserved(result)


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate_texts(TEXTS)), "n_hit"
    )
    assert collect_sorted_rows(decontaminate(docs, benchmark)) == collect_sorted_rows(
        docs.filter("doc_id != 1")
    )
    cleaned = decontaminate(docs, benchmark, max_hit_share=1.0)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == enumerate_texts(
        [TEXTS[0], "😀  wide? .", *TEXTS[2:]]
    )
    assert collect_sorted_rows(
        decontaminate(docs, benchmark.limit(0))
    ) == collect_sorted_rows(docs)


def test_results_are_unaffected_by_sharding_or_hash_collisions(spark, monkeypatch):
    texts = generate_random_strings(["a ", "B ", "c,", "é "], 60, 12)
    docs = make_documents_df(spark, enumerate_texts(texts[8:]))
    items = make_documents_df(spark, enumerate_texts(texts[:8]), "item_id")
    baseline = collect_sorted_rows(find_contamination(docs, items, 4), *RESULT_COLUMNS)
    assert 0 < sum(row[2] for row in baseline) < sum(row[1] for row in baseline)
    assert (
        collect_sorted_rows(
            find_contamination(docs, items, 4, max_broadcast_bytes=800), *RESULT_COLUMNS
        )
        == baseline
    )

    monkeypatch.setattr(blocks, "_BASE", np.uint64(0))
    assert (
        collect_sorted_rows(find_contamination(docs, items, 4), *RESULT_COLUMNS)
        == baseline
    )


def test_documents_are_scanned_once_without_shuffle(
    spark, small_dir, benchmark, capsys
):
    decontaminate(jobs.read_corpus(spark, small_dir, "documents"), benchmark).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
