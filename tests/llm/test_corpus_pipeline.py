"""Test the output of each corpus pipeline stage. All documents and their data are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm.byte_bpe import decode_ids
from starmart.llm.vocabularies import read_ranks
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    prose,
    make_arrow_table,
    with_conflicting_columns,
)
from tests.support.faults import InjectedFailure, get_file_mtimes, stop
from tests.support.results import collect_sorted_rows

LONG_TEXT = prose(2, 4_000)
TEXTS = {
    1: prose(1),
    2: LONG_TEXT,
    3: f"{LONG_TEXT} Nearly the same.",
    4: prose(1),
    5: " | ".join(prose(5).split()),
    6: f"{prose(6)} {prose(99, 12).lower()}",
    7: f"{prose(7)} Write to ada.q@mail.example today.",
    8: None,
}


@pytest.fixture
def data_dir(tmp_path):
    rows = [(doc_id, text, "en", text and len(text)) for doc_id, text in TEXTS.items()]
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    pq.write_table(make_arrow_table(rows, **types), tmp_path / "documents.parquet")
    items = make_arrow_table([(1, prose(99, 12))], item_id=pa.int64(), text=pa.string())
    pq.write_table(items, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_pipeline_cleans_corpus_and_resumes_after_failure(spark, data_dir, tmp_path):
    output = tmp_path / "out"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(corpus_pipeline, "decontaminate", stop)
        corpus_pipeline.run(spark, data_dir, str(output))
    mtimes_before = get_file_mtimes(output)

    result = corpus_pipeline.run(spark, data_dir, str(output))

    assert mtimes_before and mtimes_before.items() <= get_file_mtimes(output).items()
    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == ["doc_id", "text", "lang", "n_chars"] for df in stage_dfs)
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    ]
    assert ids_by_stage == [[1, 2, 3, 4, 6, 7], [1, 2, 6, 7], [1, 2, 7], [1, 2, 7]]
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    decoded = result.select(
        "doc_id", decode_ids(result.token_ids, read_ranks()).cast("string")
    )
    redacted = f"{prose(7)} Write to [EMAIL] today."
    assert collect_sorted_rows(decoded) == [(1, TEXTS[1]), (2, TEXTS[2]), (7, redacted)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.side_by_side
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, data_dir, name, stage
):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    result = stage(spark, docs, data_dir)
    assert result.count() == {"quality_rules": 5, "near_duplicates": 11}.get(
        name, len(make_edge_case_rows())
    )
    if name != "byte_bpe":
        assert result.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(result)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
