"""Test that results are unaffected by extra column types or case-insensitive name collisions.

All texts, addresses and chat turns are synthetic.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from starmart.llm.byte_bpe import encode_texts
from starmart.llm.chat import format_conversations
from starmart.llm.decontamination import find_contamination
from starmart.llm.language_model import score_texts
from starmart.llm.pii.tagging import find_personal_data
from starmart.llm.quality import judge_quality
from starmart.llm.token_counts import count_tokens
from starmart.llm.url_filter import classify_urls
from starmart.llm.vocabularies import read_ranks
from tests.llm.corpus import make_documents_df, prose
from tests.support.results import collect_sorted_rows

EDGE_CASE_COLUMNS = {
    "untyped": "NULL",
    "tags": "map(1, array('a'))",
    "nested": "array(named_struct('a.b', x'ff'))",
    "back`tick": "double('inf')",
}


def with_edge_case_columns(rows):
    return rows.withColumns(
        {name: F.expr(expr) for name, expr in EDGE_CASE_COLUMNS.items()}
    )


def blocked_by_host(rows):
    rules = rows.selectExpr("'example' host", "'/' path", "'block' verdict")
    return classify_urls(rows.withColumn("url", lit("x://a.example/")), rules)


def against_itself(rows):
    return find_contamination(rows, rows.selectExpr("1 item_id", "text"))


def as_one_turn(rows):
    return format_conversations(
        rows.selectExpr("*", "1 conv_id", "1 turn", "'user' role")
    )


# Each case is (transform, output column, expected value for the text "a b").
CASES = {
    "quality": (judge_quality, "kept", False),
    "tokens": (
        lambda rows: count_tokens(rows, {" a": -1.0, " b": -1.0}),
        "n_tokens",
        2,
    ),
    "personal_data": (find_personal_data, "redacted_text", "a b"),
    "overlap": (against_itself, "n_hit", 2),
    "chat": (as_one_turn, "n_turns", 1),
    "scores": (lambda rows: score_texts(rows, lit(True), iterations=1), "n_known", 3),
    "urls": (blocked_by_host, "verdict", "block"),
    "bpe": (
        lambda rows: encode_texts(rows, read_ranks(), decoded=True),
        "decoded",
        b"a b",
    ),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.side_by_side
def test_output_overwrites_existing_column_case_insensitively(spark, name):
    transform, column, expected = CASES[name]
    docs = with_edge_case_columns(make_documents_df(spark, [(1, "a b")])).withColumn(
        column.upper(), lit("old")
    )
    assert collect_sorted_rows(transform(docs), column) == [(expected,)]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
@pytest.mark.side_by_side
def test_stage_preserves_extra_columns_of_any_type(spark, empty_corpus, name):
    docs = with_edge_case_columns(make_documents_df(spark, [(1, prose(1))]))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, empty_corpus)
    assert result.dtypes == docs.dtypes
    assert result.collect() == docs.collect()
