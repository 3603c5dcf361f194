"""A content-addressed store of WARC records.

An archive is a folder with two tables. ``payloads`` holds deduplicated payloads addressed by
SHA-256, and ``heads`` holds each record's exact headers and payload address. Joining them
reconstructs the records. Payloads are bucketed by address, so they are shuffled once on write and
only the headers are shuffled on read. ``archive.json`` is written last and marks the archive as
complete.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    first,
    length,
    lit,
    nullif,
    octet_length,
    raise_error,
    replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from starmart.llm.columns import sanitized_text
from starmart.llm.warc import base32, build_header, header_field
from starmart.operators.joins import BulkLookup, split_hot_keys
from starmart.storage import files
from starmart.storage.scratch import materialize

# Default for pages with no recorded capture time.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_ID_FIELD = "Page-ID"


def _address(payload: Column) -> Column:
    """Return the payload's SHA-256 address, or null for an empty payload, which is not stored."""
    return when(length(payload) > 0, unhex(sha2(payload, 256)))


def _validate_or_raise(value: Column, condition: Column, error_prefix: str) -> Column:
    message = concat(lit(f"{error_prefix}: "), F.hex("address"))
    return when(condition, value).otherwise(raise_error(message))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as Spark tracks bucketing only in its catalog."""
    table_name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_archive(headers_df: DataFrame, payloads_df: DataFrame, folder: str) -> None:
    """Write an archive, deduplicating payloads map-side. A second hash detects collisions."""
    spark = headers_df.sparkSession
    headers_df.write.parquet(f"{folder}/heads", compression="zstd")
    checksum = xxhash64("payload")
    checksums_match = F.min(checksum) == F.max(checksum)
    deduplicated_df = (
        payloads_df.filter(length("payload") > 0)
        .withColumn("address", _address(col("payload")))
        .groupBy("address")
        .agg(
            _validate_or_raise(
                first("payload"), checksums_match, "payloads differ at one address"
            ).alias("payload")
        )
    )
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = files.qualify_path(spark, f"{folder}/payloads")
    with _temp_table_name(spark) as table_name:
        writer = deduplicated_df.write.bucketBy(num_buckets, "address").sortBy(
            "address"
        )
        writer.saveAsTable(table_name, "parquet", path=location, compression="zstd")
    files.write_json(spark, f"{folder}/archive.json", {"buckets": num_buckets})


def store_records(records: DataFrame, folder: str) -> None:
    """Write WARC records to a new archive, keeping duplicates. Null payloads count as empty."""
    headers_df = records.select("head", _address(col("payload")).alias("address"))
    _write_archive(headers_df, records.select("payload"), folder)


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    num_buckets = int(files.read_json(spark, f"{folder}/archive.json")["buckets"])
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} (address binary, payload binary) USING parquet
                CLUSTERED BY (address) SORTED BY (address) INTO {num_buckets} BUCKETS
                LOCATION :location""",
            {"location": files.qualify_path(spark, f"{folder}/payloads")},
        )
        return spark.table(table_name)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, as they were stored. A missing or altered payload is an error."""
    payloads_df = _read_payloads(spark, folder)
    headers_df = spark.read.schema("head binary, address binary").parquet(
        f"{folder}/heads"
    )
    hot_df, regular_df, hot_keys_df = split_hot_keys(
        headers_df.filter("address IS NOT NULL"), ["address"]
    )
    # Drop bucketing for hot keys so Spark can broadcast their payloads or split skewed partitions.
    hot_payloads_df = materialize(payloads_df.join(hot_keys_df, "address", "left_semi"))
    joined_df = regular_df.join(payloads_df.hint("merge"), "address", "left").union(
        hot_df.join(hot_payloads_df, "address", "left")
    )
    hash_matches = _address(col("payload")) == col("address")
    payload = _validate_or_raise(
        col("payload"), hash_matches, "a payload is missing or altered"
    )
    header_only_df = headers_df.filter("address IS NULL").select("head", lit(b""))
    return joined_df.select("head", payload.alias("payload")).union(header_only_df)


def _build_capture_header(captured_at: str) -> Column:
    """Build a capture's headers: a revisit if ``original`` is set, otherwise a response."""
    is_revisit = col("original").isNotNull()
    http_header = build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("capture.record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("capture.uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        _PAGE_ID_FIELD: col("capture.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(build_header("WARC/1.1", fields), http_header).cast("binary")


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = UNKNOWN_DATE,
) -> None:
    """Create an archive with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the full HTML encoded as UTF-8. Among identical payloads of at least
    ``min_revisit_bytes``, the smallest ``page_id`` becomes the response record and the others
    become revisit records that refer to it.

    A null ``html`` or ``url`` is treated as empty, and spaces, tabs and line breaks in URLs are
    percent-encoded. A null ``page_id`` sorts last and ties are broken by URL. A duplicate row
    becomes a revisit of its own page. Other columns are ignored. Empty input creates an empty
    archive.
    """
    payloads_df = pages.select(
        "page_id", "url", sanitized_text("html").cast("binary").alias("payload")
    )
    uri = sanitized_text("url")
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    capture = struct(
        col("page_id").isNull().alias("unnamed"),
        "page_id",
        uri.alias("uri"),
        expr("concat('<urn:uuid:', uuid(), '>')").alias("record_id"),
    )
    captures_df = materialize(
        payloads_df.select(
            capture.alias("capture"),
            sha2("payload", 256).alias("sha256"),
            F.sha1("payload").alias("sha1"),
            length("payload").cast("long").alias("size"),
        )
    )
    originals_df = (
        captures_df.filter(col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("capture").alias("original"), count("*").alias("captures"))
        .filter("captures > 1")
    )
    joined_df = BulkLookup(originals_df, ["sha256"]).attach(captures_df)
    headers_df = joined_df.withColumn("original", nullif("original", "capture")).select(
        _build_capture_header(captured_at).alias("head"),
        expr("if(original IS NULL AND size > 0, unhex(sha256), NULL)").alias("address"),
    )
    _write_archive(headers_df, payloads_df.select("payload"), folder)


def index_captures(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit, computed from the actual record bytes.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` (a revisit's original page) and ``uri``. A revisit takes its size
    and digest from the referenced response; both are null if that response is not in ``records``.
    """
    head = col("head")
    page_id = header_field(head, _PAGE_ID_FIELD).try_cast("long").alias("page_id")
    size = length("payload").cast("long").alias("size")
    sha1 = F.sha1("payload").alias("sha1")
    metadata_df = materialize(
        records.select(
            header_field(head, "WARC-Type").alias("record_type"),
            header_field(head, "WARC-Record-ID").alias("record_id"),
            header_field(head, "WARC-Refers-To").alias("referred_id"),
            header_field(head, "WARC-Target-URI").alias("uri"),
            struct(page_id, size, sha1).alias("own"),
        )
    )
    responses_df, revisits_df = (
        metadata_df.filter(col("record_type") == t) for t in ("response", "revisit")
    )
    originals_df = responses_df.select("record_id", "own").toDF(
        "referred_id", "original"
    )
    lookup = BulkLookup(originals_df.dropDuplicates(["referred_id"]), ["referred_id"])
    payload_info = when(col("record_type") == "response", col("own")).otherwise(
        col("original")
    )
    return (
        lookup.attach(revisits_df)
        .unionByName(responses_df, allowMissingColumns=True)
        .select(
            "own.page_id",
            payload_info["size"].alias("payload_bytes"),
            base32(payload_info["sha1"]).alias("payload_digest"),
            "record_type",
            col("original.page_id").alias("refers_to"),
            "uri",
        )
    )
