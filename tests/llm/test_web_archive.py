"""Test byte-exact WARC round trips and payload deduplication. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from starmart.llm import jobs, web_archive
from starmart.llm.warc import read_warc_files, write_warc_files
from starmart.llm.web_archive import (
    archive_pages,
    index_captures,
    read_records,
    store_records,
)
from starmart.operators import joins
from tests.llm.corpus import (
    assert_matches_sql,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows

RECORDS_SCHEMA = "head binary, payload binary"


def make_record(payload, http_headers=b"", spelling=b"Content-Length: "):
    type_header = b"Content-Type: application/http\r\n" if http_headers else b""
    length_header = b"%s%d\r\n" % (spelling, len(http_headers + payload))
    return (
        b"WARC/1.0\r\nX-Odd:  \xff kept \r\n"
        + type_header
        + length_header
        + b"\r\n"
        + http_headers,
        payload,
    )


SAMPLES = [
    make_record(b""),
    make_record(b"\x00\xff\r\n\r\nWARC/1.0\r\n"),
    make_record(b"same", b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\n"),
    *[make_record(b"same", spelling=b"content-length:")] * 3,
]


@pytest.mark.side_by_side
def test_archive_index_covers_every_page(spark, any_corpus):
    pages = read_stored_rows(any_corpus, "pages", "page_id", "html")
    first_page_ids = {}
    expected = []
    for page_id, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
        first_page_ids.setdefault(payload, page_id)
    index_df = jobs.page_archive(spark, any_corpus)
    assert_same_rows(index_df.drop("uri").collect(), expected)
    assert_matches_sql(index_df, "page_archive", any_corpus)


def test_each_exported_record_is_gzip_member_with_correct_length(
    spark, odd_corpus, tmp_path
):
    jobs.page_archive(spark, odd_corpus, str(tmp_path))
    remaining = b"".join(map(Path.read_bytes, tmp_path.glob("warc/*.warc.gz")))
    records = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == len(read_stored_rows(odd_corpus, "pages", "page_id"))
    for header, _, content in (record.partition(b"\r\n\r\n") for record in records):
        assert re.fullmatch(rb"WARC/1\.1(\r\n[\w-]+: [^\r\n]*)+", header)
        assert len(content) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4


@pytest.mark.parametrize("busy_from", [3, 10_000])
def test_records_round_trip_through_warc_files_and_archive(
    spark, tmp_path, monkeypatch, busy_from
):
    monkeypatch.setattr(joins, "ROWS_OF_A_BUSY_KEY", busy_from)
    raw_records = [head + payload + b"\r\n\r\n" for head, payload in SAMPLES]
    (tmp_path / "plain.warc").write_bytes(b"".join(raw_records[:3]))
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(b"".join(raw_records[3:])))

    store_records(read_warc_files(spark, str(tmp_path)), f"{tmp_path}/archive")
    write_warc_files(read_records(spark, f"{tmp_path}/archive"), f"{tmp_path}/out", 2)

    assert collect_sorted_rows(read_warc_files(spark, f"{tmp_path}/out")) == sorted(
        SAMPLES
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 2
    assert not spark.catalog.listTables(pattern="payloads_*")


def test_record_over_16_mb_round_trips(spark, tmp_path):
    large_record = make_record(bytes(range(256)) * 70_000)
    write_warc_files(
        spark.createDataFrame([large_record], RECORDS_SCHEMA), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(read_warc_files(spark, f"{tmp_path}/out")) == [
        large_record
    ]


def test_read_records_does_not_shuffle_payloads(spark, tmp_path, capsys):
    store_records(spark.createDataFrame(SAMPLES, RECORDS_SCHEMA), str(tmp_path))
    read_records(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_payloads_below_min_revisit_bytes_remain_responses(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (4, "u", "abc"), (3, "u", "abc")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    archive_pages(pages_df, str(tmp_path), min_revisit_bytes=3)
    index_df = index_captures(read_records(spark, str(tmp_path)))
    assert collect_sorted_rows(index_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_detects_corruption_and_hash_collisions(spark, tmp_path, monkeypatch):
    # Simulate a truncated file, a corrupted payload and a content hash collision.
    (tmp_path / "cut.warc").write_bytes(b"".join(SAMPLES[2])[:-1])
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_warc_files(spark, str(tmp_path)).collect()

    records_df = spark.createDataFrame(SAMPLES, RECORDS_SCHEMA)
    store_records(records_df, f"{tmp_path}/a")
    for file in tmp_path.glob("a/payloads/*.parquet"):
        table = pq.read_table(file)
        pq.write_table(
            table.set_column(1, "payload", pa.repeat(b"other", len(table))), file
        )
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or altered"):
        read_records(spark, f"{tmp_path}/a").collect()

    monkeypatch.setattr(
        web_archive, "_address", lambda payload: substring(payload, 1, 0)
    )
    with pytest.raises(Exception, match="payloads differ"):
        store_records(records_df, f"{tmp_path}/b")
