"""Tests for parsing uploaded text. The malformed lines and corrupt files are synthetic."""

import csv
import gzip
import io
from codecs import BOM_UTF8
from random import Random

import pytest

from starmart.functions.parsing import csv_fields, iso_date, parse_as, short_date
from starmart.sources import uploads
from starmart.sources.handoff import read_csv_with_header, read_untyped_csv
from tests.support.results import collect_sorted_rows
from tests.support.tables import make_upload_file, write_tables


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(expression).collect()]


def test_csv_fields_round_trips_csv_writer_output(spark):
    rng = Random(0)
    records = [
        ["".join(rng.choices('a,"é \\', k=rng.randrange(5))) for _ in range(num_fields)]
        for num_fields in rng.choices(range(1, 6), k=500)
    ] + [['"' * 50_000, "x" * 200_000], ['a"'] * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(spark, csv_fields("text"), buffer.getvalue().splitlines())
        == records
    )


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"open', 'a"b', '"a"b', ' "a"', 'a,"b""', '"a" ,b']
    assert evaluate_expression(spark, csv_fields("text"), lines) == [None] * len(lines)


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            "int",
            {"-7": -7, "007": 7},
            ["", "+1", " 1", "1.0", "1\n", "2147483648", "١"],
        ),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808"]),
        ("float", {"-0.5": -0.5, "3": 3.0}, ["1.", ".5", "1e3", "NaN", "1f", "9" * 40]),
        ("double", {"1" + "0" * 40: 1e40}, ["Infinity", "9" * 400]),
    ],
)
def test_numeric_parsing_is_strict(spark, data_type, valid, invalid):
    parsed = evaluate_expression(spark, parse_as("text", data_type), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_date_parsing_requires_exact_format_and_valid_date(spark):
    texts = [
        "2024-02-29",
        "29/02/96",
        "2023-02-29",
        "29/02/23",
        "2024-2-9",
        "2024-02-09 ",
    ]
    assert evaluate_expression(spark, iso_date("text").cast("string"), texts) == [
        "2024-02-29",
        *[None] * 5,
    ]
    short_dates = evaluate_expression(spark, short_date("text").cast("string"), texts)
    assert short_dates == [None, "2096-02-29", *[None] * 4]


def test_rejected_lines_are_quarantined_with_upload_id_and_line_number(spark, tmp_path):
    text = 'TEAM,Ranking,Team\r\nOtters,1,x\r\n\r\nGulls\r\n"Herons,2,x\r\n,two,x\r\na,b,c,d'
    files = [
        make_upload_file(1, "raw/points_table.csv", "old"),
        make_upload_file(2, "raw/points_table.csv", text),
    ]
    data_dir = write_tables(tmp_path / "in", upload_files=files)
    valid_df = uploads.scan_points_csv(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(valid_df, "line_no", "team", "ranking") == [
        (2, "Otters", 1),
        (6, "", None),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/points_lines/quarantined=true")
    assert collect_sorted_rows(
        quarantine_df, "upload_id", "line_no", "rejection", "rejected_line"
    ) == [
        (1, 4, "too_few_fields", "Gulls"),
        (1, 5, "broken_quotes", '"Herons,2,x'),
        (1, 7, "too_many_fields", "a,b,c,d"),
    ]


def test_line_numbers_are_contiguous_in_long_file(spark, tmp_path):
    text = "\n".join(["match_id", *map(str, range(2, 3502))])
    data_dir = write_tables(
        tmp_path, upload_files=[make_upload_file(1, "raw/deliveries.csv", text)]
    )
    lines = collect_sorted_rows(
        uploads.scan_deliveries_csv(spark, data_dir), "line_no", "match_id"
    )
    assert lines == [(line_no, line_no) for line_no in range(2, 3502)]


def test_malformed_stadium_lists_are_quarantined_and_yield_no_rows(spark, tmp_path):
    valid_texts = ['[{"venue": "Caf\\u00e9", "city": 7}]', "[]"]
    texts = [*valid_texts, "", '[{"venue": "A"}, {', "[{}] []", "{}"]
    files = [
        make_upload_file(n, "raw/stadiums.json", text, upload_id=n)
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "in", upload_files=files)
    stadiums_df = uploads.scan_stadiums_json(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(stadiums_df) == [(0, 1, "Café", "7", None, None)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/stadium_lists/quarantined=true")
    assert collect_sorted_rows(quarantine_df, "file_id") == [(2,), (3,), (4,), (5,)]


def test_untyped_csv_returns_null_for_non_numeric_text(spark, tmp_path):
    (tmp_path / "part.csv").write_text('runs,name\nfour,""\n4, Ash \n')
    df = read_untyped_csv(spark, str(tmp_path), {"runs": "bigint", "name": "string"})
    assert collect_sorted_rows(df) == [(None, None), (4, " Ash ")]


def test_stadium_json_preserves_numeric_literals_verbatim(spark, tmp_path):
    numeric_fields = '"city": 1.50, "state": -1e3 ,"country":0.12345678901234567890123'
    texts = [f'[{{"venue": "No. \\"7\\", 2,", {numeric_fields}}}, {{"city": true}}]']
    texts += ['[{"city": 01}]', "[{1: 2}]"]
    files = [
        make_upload_file(n, "raw/stadiums.json", text, upload_id=n)
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, upload_files=files)
    assert collect_sorted_rows(uploads.scan_stadiums_json(spark, data_dir)) == [
        (0, 1, 'No. "7", 2,', "1.50", "-1e3", "0.12345678901234567890123"),
        (0, 2, None, "true", None, None),
    ]


def test_header_detection_does_not_read_entire_files(spark, tmp_path):
    text = "runs,name\n" + "".join(f"{n},Ash\n" for n in range(200_000))
    (tmp_path / "a.csv").write_text("runs,name\n4,Birch\n")
    # Deliberately truncate the gzip file so that any full read fails.
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode())[:-1_000])
    df = read_csv_with_header(
        spark, str(tmp_path), {"runs": "int"}, optional={"name": "string"}
    )
    assert df.columns == ["name", "runs"] and len(df.inputFiles()) == 2


def test_header_detection_handles_irregular_and_empty_files(spark, tmp_path):
    def read_rows():
        return collect_sorted_rows(
            read_csv_with_header(
                spark, str(tmp_path), {"runs": "int", "name": "string"}, {}
            )
        )

    assert read_rows() == []
    # Synthetic edge-case files.
    contents = {
        "100% a+b.csv": b'runs,name\n1,Ash\n1,Ash\n,\nfour,""\n',
        "marked.csv": BOM_UTF8 + b"runs,name\r\n2,Birch\r\n",
        "packed.csv.gz": gzip.compress(b"name,runs\nCedar,3"),
        "returns.csv": b"note,name,runs\rx,Elm,4\r",
        "late header.csv": b"\nruns,name\n5,Fir\n",
        "only header.csv": b"runs,name",
        "only mark.csv": BOM_UTF8,
        "no bytes.csv.gz": b"",
        "no text.csv.gz": gzip.compress(b""),
        **dict.fromkeys(
            ("_metadata.json", "_common_metadata", "_SUCCESS", ".hidden"), b"{}\n"
        ),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    non_null_rows = [
        (1, "Ash"),
        (1, "Ash"),
        (2, "Birch"),
        (3, "Cedar"),
        (4, "Elm"),
        (5, "Fir"),
    ]
    assert read_rows() == [(None, None), (None, None), *non_null_rows]
