"""Ingest files from the landing area, where each upload is the folder of one tournament.

A re-uploaded file supersedes the earlier version. Malformed lines and files never fail a job: they
are stored with ``quarantined=true`` alongside the accepted rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from starmart.functions.numbers import sum_columns
from starmart.functions.parsing import csv_fields
from starmart.operators.concurrency import repartition_by_keys
from starmart.operators.joins import lookup
from starmart.sources import feed
from starmart.sources.file_formats import (
    CSV_LAYOUTS,
    CSV_PATHS,
    DELIVERIES_CSV,
    MATCHES_CSV,
    POINTS_CSV,
    REQUIRED_PATHS,
    STADIUMS_PATH,
    CsvLayout,
    header_shape,
    is_record,
    parse_csv_lines,
    parse_stadium_lists,
    rejection,
    explode_stadium_entries,
    with_header_names,
)
from starmart.storage.quarantine import store_with_quarantine

_FILE_KEY_COLUMNS = ("file_id", "upload_id", "file_path")

_LINES_PER_CHUNK = 200

# A file's chunks are salted across this many tasks. Each file is a single value of up to 2 GB.
_NUM_SALT_BUCKETS = 16


def get_latest_file_ids(
    files_df: DataFrame, uploads_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest ``file_id`` per upload and required path, within ``uploads_df`` if set."""
    required_df = files_df.filter(col("file_path").isin(*REQUIRED_PATHS))
    latest_df = required_df.groupBy("upload_id", "file_path").agg(
        F.max("file_id").alias("file_id")
    )
    if uploads_df is not None:
        latest_df = latest_df.join(uploads_df, "upload_id", "left_semi")
    return latest_df.select("file_id")


def _split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split files into chunks of lines, each with its file's ``first_line``, and repartition them.

    This lets multiple tasks parse a large file. A stadium list is kept intact as a single line.
    """
    is_json = f"file_path = '{STADIUMS_PATH}'"
    split_expr = r"split(replace(file_text, '\r\n', '\n'), '\n')"
    size = _LINES_PER_CHUNK
    chunks_expr = f"transform(sequence(1, size(lines), {size}), start -> slice(lines, start, {size}))"
    chunked_df = (
        files_df.selectExpr(
            *_FILE_KEY_COLUMNS,
            f"IF({is_json}, array(file_text), {split_expr}) AS lines",
        )
        .selectExpr("*", f"IF({is_json}, NULL, lines[0]) AS first_line")
        .selectExpr(
            *_FILE_KEY_COLUMNS,
            "first_line",
            f"posexplode_outer({chunks_expr}) AS (chunk_no, chunk)",
        )
    )
    return repartition_by_keys(
        chunked_df.withColumn("lane", col("chunk_no") % _NUM_SALT_BUCKETS),
        "file_id",
        "lane",
    )


def select_chunks(files_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the chunks of the files listed in ``ids_df``.

    The ids are replicated across all salt buckets so the join reuses the chunks' partitioning.
    The file text is therefore shuffled only once, regardless of the number of ids.
    """
    salted_ids_df = ids_df.withColumn(
        "lane", explode(lit(list(range(_NUM_SALT_BUCKETS))))
    )
    return (
        _split_into_chunks(files_df)
        .join(salted_ids_df, ["file_id", "lane"])
        .drop("lane")
    )


def read_latest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chunks of the latest file versions for every upload in ``data_dir``."""
    files_df = feed.upload_files(spark, data_dir)
    return select_chunks(files_df, get_latest_file_ids(files_df))


def _explode_lines(
    chunks: DataFrame, header: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode chunks into ``line`` rows, with ``line_no`` and ``header`` evaluated on ``names``."""
    line_no_expr = f"chunk_no * {_LINES_PER_CHUNK} + index + 1 AS line_no"
    return (
        with_header_names(chunks)
        .withColumn("header", header)
        .selectExpr(
            *passthrough_cols,
            "header",
            "chunk_no",
            "posexplode(chunk) AS (index, line)",
        )
        .selectExpr(*passthrough_cols, "header", line_no_expr, "line")
    )


def _validate_lines(chunks: DataFrame) -> DataFrame:
    """Explode the CSV chunks into lines and add each record's ``rejection`` reason, if any."""
    csv_chunks = chunks.filter(col("file_path").isin(*CSV_PATHS))
    return (
        _explode_lines(csv_chunks, array_size("names"), *_FILE_KEY_COLUMNS)
        .withColumn("fields", csv_fields("line"))
        .withColumn("rejection", when(is_record(), rejection("header")))
    )


def load_uploaded_csv(
    chunks: DataFrame, layout: CsvLayout, output_dir: str | None
) -> DataFrame:
    """Write parsed lines to ``<layout>_lines``, quarantining rejects, and return accepted rows."""
    layout_chunks = chunks.filter(col("file_path") == layout.path)
    parsed_df = parse_csv_lines(
        _explode_lines(layout_chunks, header_shape(layout), "upload_id"), layout
    )
    is_rejected = col("rejection").isNotNull()
    stored = store_with_quarantine(
        parsed_df, is_rejected, output_dir, f"{layout.name}_lines"
    )
    return stored.accepted.select("upload_id", "line_no", *layout.schema)


def load_uploaded_stadiums(chunks: DataFrame, output_dir: str | None) -> DataFrame:
    """Write ``stadium_lists``, quarantining malformed files, and return the accepted entries."""
    json_chunks = chunks.filter(col("file_path") == STADIUMS_PATH)
    parsed_df = parse_stadium_lists(
        json_chunks.selectExpr("upload_id", "file_id", "chunk[0] AS file_text")
    )
    stored = store_with_quarantine(
        parsed_df, col("stadiums").isNull(), output_dir, "stadium_lists"
    )
    return explode_stadium_entries(stored.accepted, "upload_id")


def scan_deliveries_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded ball-by-ball files into typed rows.

    Columns are matched by header name, ignoring order and case. Missing columns and unparseable
    values become null. A line is rejected only for malformed quoting or a wrong field count.
    """
    return load_uploaded_csv(
        read_latest_chunks(spark, data_dir), DELIVERIES_CSV, output_dir
    )


def scan_matches_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded match files into typed rows, keeping ``date`` as the raw string."""
    return load_uploaded_csv(
        read_latest_chunks(spark, data_dir), MATCHES_CSV, output_dir
    )


def scan_points_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded standings, mapping headers such as ``Net Run Rate`` to typed columns."""
    return load_uploaded_csv(
        read_latest_chunks(spark, data_dir), POINTS_CSV, output_dir
    )


def scan_stadiums_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded stadium entries, numbered in file order; a malformed file yields none."""
    return load_uploaded_stadiums(read_latest_chunks(spark, data_dir), output_dir)


def check_readiness(files_df: DataFrame) -> DataFrame:
    """Return one readiness row per upload in ``files_df``; see ``upload_readiness``."""
    path = col("file_path")
    first_arrivals = [
        F.min(when(path == name, col("arrived_at"))) for name in REQUIRED_PATHS
    ]
    uploads_df = files_df.groupBy("upload_id").agg(
        array(*first_arrivals).alias("arrivals"),
        count_if(path.isin(*REQUIRED_PATHS)).alias("required_files"),
        count_if(~path.isin(*REQUIRED_PATHS)).alias("other_files"),
    )
    arrivals = col("arrivals")
    present_count = F.size(array_compact(arrivals))
    is_ready = present_count == len(REQUIRED_PATHS)
    missing_paths = F.filter(
        lit(list(REQUIRED_PATHS)), lambda _, index: arrivals[index].isNull()
    )
    return uploads_df.select(
        "upload_id",
        is_ready.alias("ready"),
        missing_paths.alias("missing"),
        when(is_ready, array_max(arrivals)).alias("ready_at"),
        (col("required_files") - present_count).alias("resent_files"),
        "other_files",
    )


def upload_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each upload received all four required files, and which are missing.

    Paths must match exactly, and file contents are not checked. Re-uploaded and unexpected files
    are counted because they can indicate an upstream problem.
    """
    return check_readiness(feed.upload_files(spark, data_dir))


def upload_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every uploaded CSV file, including superseded ones, against its declared columns.

    Reports missing and unexpected headers, and the number of lines that the scans accept and
    reject, so the sender can be told what to fix.
    """
    files_df = feed.upload_files(spark, data_dir)
    counts_df = (
        _validate_lines(_split_into_chunks(files_df))
        .groupBy(*_FILE_KEY_COLUMNS, expr("IF(line_no = 1, line, NULL) AS first_line"))
        .agg(
            count_if(is_record()).alias("records"),
            count("rejection").alias("rejected_lines"),
        )
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            F.max("first_line").alias("first_line"),
            *sum_columns("records", "rejected_lines"),
        )
    )
    latest_df = files_df.groupBy("upload_id", "file_path").agg(
        F.max("file_id").alias("newest_id")
    )
    actual_headers = coalesce("names", array())
    expected_headers = coalesce(
        *[
            when(col("file_path") == layout.path, lit(layout.headers))
            for layout in CSV_LAYOUTS
        ]
    )
    return lookup(
        with_header_names(counts_df), latest_df, ["upload_id", "file_path"]
    ).select(
        *_FILE_KEY_COLUMNS,
        expr("file_id < newest_id AS superseded"),
        sort_array(array_except(expected_headers, actual_headers)).alias(
            "missing_columns"
        ),
        sort_array(array_except(actual_headers, expected_headers)).alias(
            "extra_columns"
        ),
        expr("records - rejected_lines AS accepted_lines"),
        "rejected_lines",
    )


def upload_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected line with its location and reason, for reporting back to the sender.

    The ``rejection`` is ``broken_header``, ``broken_quotes``, ``too_few_fields`` or
    ``too_many_fields``. Superseded files are excluded.
    """
    rejected_df = _validate_lines(read_latest_chunks(spark, data_dir)).filter(
        "rejection IS NOT NULL"
    )
    return rejected_df.select("upload_id", "file_path", "line_no", "rejection", "line")
