"""Texts and tables for testing the corpus operators. All data here is synthetic."""

import hashlib
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.definitions import sql_definition
from tests.support.results import assert_same_rows

_SYLLABLES = (
    "ka",
    "lo",
    "min",
    "ter",
    "us",
    "the",
    "an",
    "ré",
    "süd",
    "ño",
    "pi",
    "vo",
)

# Names the operators use for output and temporary columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_record",
        "_content",
        "_key",
        "_place",
        "_found",
        "_row",
        "_code",
        "_block",
        "row",
        "page",
    ),
    *(
        "count",
        "key",
        "value",
        "words",
        "token",
        "fingerprint",
        "component",
        "length",
        "address",
    ),
    *("a.b", "with space"),
)


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of random synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_random_strings(
    alphabet: Sequence[str], count: int, max_parts: int = 30
) -> list[str]:
    """Generate strings by concatenating up to ``max_parts`` random elements of ``alphabet``."""
    rng = Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_parts)))
        for _ in range(count)
    ]


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul \N{KELVIN SIGN} ß\xa0ẞ 漢字\u3000かな 😀\x00\x1c\x85 e\u0301",
    "same line\nsame line\r\nsame line\n\n \nsame line",
    "a b c d e " * 5,
    "x" * 20_000,
    prose(-1, 120_000),
)


def enumerate_texts(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts as rows, plus null IDs, a duplicate row and an ID collision."""
    extra_rows = [
        (None, prose(1)),
        (None, None),
        (90, prose(2)),
        (90, prose(2)),
        (90, prose(3)),
    ]
    return [*enumerate_texts(EDGE_CASE_TEXTS), *extra_rows]


def make_arrow_table(rows: Sequence[tuple], **column_types: pa.DataType) -> pa.Table:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, **{id_column: pa.int64(), "text": pa.string()})
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names may collide or require quoting, each set to its own name."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    row = result_df.first()
    assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == list(
        CONFLICTING_COLUMN_NAMES
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    records = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in records]


def checksum(values: Iterable) -> str:
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "pages"):
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{path}')"
            )
        expected = connection.sql(sql_definition(query_name))
        assert result_df.columns == list(expected.columns)
        assert_same_rows(result_df.collect(), expected.fetchall())
