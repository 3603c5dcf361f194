"""Readers and writers for Web ARChive (WARC, ISO 28500) records and files.

Each record is a row with two binary columns. ``head`` holds the WARC header, followed by the HTTP
header if the record contains an HTTP message, and ``payload`` holds the remaining content.
Concatenating both and appending two CRLFs reproduces the record byte for byte.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lpad,
    regexp_extract_all,
    substring_index,
    translate,
)

from starmart.llm.blocks import BLOCK_BYTES, map_blocks
from starmart.storage import files

RECORDS_PER_FILE = 10_000

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MAX_MEMBER_BYTES = (1 << 24) - 1

_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)

# The Base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to the uppercase Base32 encoding used for WARC digests."""
    chunks = (
        lpad(conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    )
    return translate(concat(*chunks), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET)


def build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a WARC or HTTP header, including the trailing blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def header_field(head: Column, name: str) -> Column:
    """Extract a WARC header field's value, or null if it is missing or empty."""
    header = substring_index(head.cast("string"), _BLANK_LINE.decode(), 1)
    return get(
        regexp_extract_all(header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*+([^\r]+)")), 0
    )


def _gzip_members(record: bytes, level: int) -> bytes:
    """Gzip a record as one member, or several if 16 MiB or larger. The last byte is always zero."""
    chunks = (
        record[i : i + _MAX_MEMBER_BYTES]
        for i in range(0, len(record), _MAX_MEMBER_BYTES)
    )
    return b"".join(zlib.compress(chunk, level, _GZIP_FORMAT) for chunk in chunks)


def write_warc_files(
    records: DataFrame,
    folder: str,
    records_per_file: int = RECORDS_PER_FILE,
    level: int = 1,
) -> None:
    """Write records to ``.warc.gz`` files in a new folder, compressing each record separately.

    Uses Spark's text writer, which supports any file system and commits each file exactly once even
    if tasks are retried. The writer appends a separator to every row, so each compressed record's
    trailing zero byte is stripped and then restored by a NUL line separator.
    """

    def compress(block: pa.Array) -> pa.Array:
        members = [_gzip_members(record, level)[:-1] for record in block.to_pylist()]
        return pa.array(members, pa.binary())

    members = map_blocks(
        compress, "binary", concat("head", "payload", lit(_BLANK_LINE))
    )
    writer = records.select(members.cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    files.change_suffixes(records.sparkSession, folder, ".txt", ".warc.gz")


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record in an uncompressed stream."""
    while line := stream.readline():
        lines = [line]
        while line not in (_LINE_END, b""):
            lines.append(line := stream.readline())
        warc_header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(warc_header)
        if not warc_header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {warc_header[:80]!r}")
        content = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"a record does not end where its header says: {warc_header[:200]!r}"
            )
        http_header, sep, payload = content.partition(_BLANK_LINE)
        yield (
            (warc_header + http_header + sep, payload)
            if _HTTP_CONTENT_TYPE.search(warc_header)
            else (warc_header, content)
        )


def _parse_file(content: bytes) -> Iterator[pa.RecordBatch]:
    stream = io.BytesIO(content)
    records = parse_records(
        gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
    )
    while True:
        headers, payloads, batch_bytes = [], [], 0
        while batch_bytes < BLOCK_BYTES and (record := next(records, None)):
            headers.append(record[0])
            payloads.append(record[1])
            batch_bytes += sum(map(len, record))
        if not headers:
            return
        yield pa.record_batch({"head": headers, "payload": payloads})


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            try:
                yield from _parse_file(content.as_py())
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from a folder's ``.warc`` and ``.warc.gz`` files, failing on corrupt files.

    A task loads each raw file into memory, so files must be under 2 GB on disk. Records are then
    decompressed one at a time.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    return files_df.select("path", "content").mapInArrow(
        _parse_files, "head binary, payload binary"
    )
