import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_rows, prose, make_arrow_table

LONG, TEXT = pa.int64(), pa.string()


def _write_corpus(folder, docs=(), benchmark_items=(), pages=(), turns=()) -> str:
    tables = {
        "documents": make_arrow_table(docs, doc_id=LONG, text=TEXT),
        "benchmark": make_arrow_table(benchmark_items, item_id=LONG, text=TEXT),
        "pages": make_arrow_table(pages, page_id=LONG, url=TEXT, html=TEXT),
        "conversations": make_arrow_table(
            turns, conv_id=LONG, turn=LONG, role=TEXT, text=TEXT
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    # All rows, including the chat turns, are synthetic test data.
    benchmark_items = [
        (9, "TWO, words!"),
        (10, "two words"),
        (10, "two words"),
        (None, "one"),
        (3, None),
    ]
    urls = [
        None,
        "",
        "no scheme.com/",
        "a://WWW.Example.COM/en/",
        "b://com",
        "://x.net/es/#/fr/",
    ]
    urls += [
        "x://É.com/?u=y://z.net/fr/",
        "x://notexample.com/en/a b\r\n",
        "x://a.net:80/es/",
    ]
    rows = make_edge_case_rows()
    pages = [
        (doc_id, urls[i % len(urls)], text) for i, (doc_id, text) in enumerate(rows)
    ]
    turns = [
        (doc_id, i % 3 or None, "user", text) for i, (doc_id, text) in enumerate(rows)
    ]
    folder = tmp_path_factory.mktemp("odd_corpus")
    return _write_corpus(
        folder, rows, [*benchmark_items, (4, prose(2)[100:])], [*pages, pages[4]], turns
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return _write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    """Parametrize a test over the generated, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
