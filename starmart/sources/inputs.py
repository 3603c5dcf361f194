"""Read the four inputs of the star schema from text files, raw tables or uploads."""

import logging
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from starmart.operators.concurrency import run_concurrently
from starmart.operators.joins import BulkLookup
from starmart.operators.mapping import Schema, create_empty_df
from starmart.operators.running import with_range_blocks, with_running_sums
from starmart.sources import feed
from starmart.sources.file_formats import (
    CSV_LAYOUTS,
    REQUIRED_PATHS,
    STADIUMS_PATH,
    CsvLayout,
    header_shape,
    parse_csv_lines,
    parse_stadium_lists,
    explode_stadium_entries,
    with_header_names,
)
from starmart.sources.schemas import RAW_STADIUMS
from starmart.sources.uploads import load_uploaded_csv, load_uploaded_stadiums
from starmart.storage import files
from starmart.storage.quarantine import store_with_quarantine
from starmart.storage.scratch import new_intermediate_folder, materialize, overwrite

log = logging.getLogger(__name__)

INPUT_TABLES = ("raw_deliveries", "raw_matches", "raw_points", "raw_stadiums")

UNSCOPED: Schema = {}
UPLOAD_SCOPE: Schema = {"upload_id": "bigint"}

# Map CSV column names to raw table column names where they differ.
_MATCH_COLUMN_RENAMES = {"date": "match_date"}
_POINTS_COLUMN_RENAMES = {
    "matches": "matches_played",
    "for": "runs_for",
    "against": "runs_against",
}

# Spark error classes for a missing or corrupt file.
_READ_ERROR_CLASSES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")


@dataclass(frozen=True)
class RawInputs:
    """Deliveries, matches, standings and stadiums, with the column names of the raw tables.

    ``scope`` holds the columns that identify a tournament when the inputs contain several.
    Lookups and numbering are always confined to a single tournament.
    """

    deliveries: DataFrame
    matches: DataFrame
    points: DataFrame
    stadiums: DataFrame
    scope: Schema


def _has_text_files(spark: SparkSession, data_dir: str) -> bool:
    return files.exists(spark, f"{data_dir}/raw")


def find_missing_inputs(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the paths of the required inputs that are missing from ``data_dir``."""
    if _has_text_files(spark, data_dir):
        required_paths = [f"{data_dir}/{path}" for path in REQUIRED_PATHS]
    else:
        required_paths = [feed.table_path(data_dir, table) for table in INPUT_TABLES]
    return [path for path in required_paths if not files.exists(spark, path)]


def read_inputs(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> RawInputs:
    """Read the inputs from the text files in ``<data_dir>/raw``, falling back to the raw tables.

    Text files are parsed once into ``staging_dir``, which also stores their rejected lines.
    """
    stadiums_df = read_stadiums(spark, data_dir)
    if not _has_text_files(spark, data_dir):
        readers = (feed.deliveries, feed.matches, feed.points)
        return RawInputs(
            *(read(spark, data_dir) for read in readers), stadiums_df, UNSCOPED
        )
    loaders = [
        partial(_load_csv_file, spark, data_dir, layout, staging_dir)
        for layout in CSV_LAYOUTS
    ]
    return _build_raw_inputs(
        *run_concurrently(spark, *loaders), stadiums_df, scope=UNSCOPED
    )


def get_scope(df: DataFrame) -> Schema:
    """Return the columns that identify a tournament in a table; empty if it holds only one."""
    return UPLOAD_SCOPE if UPLOAD_SCOPE.keys() <= set(df.columns) else UNSCOPED


def read_uploaded_inputs(
    chunks: DataFrame, staging_dir: str | None = None
) -> RawInputs:
    """Parse the ``select_chunks`` output for any number of uploads, scoped by ``upload_id``.

    The landing area is scanned once: chunks are staged, partitioned by ``file_path``, and each
    parser reads only its own partition.
    """
    staged_df = overwrite(
        chunks, new_intermediate_folder(chunks.sparkSession), "file_path"
    )
    parsed_dfs = run_concurrently(
        staged_df.sparkSession,
        *[
            partial(load_uploaded_csv, staged_df, layout, staging_dir)
            for layout in CSV_LAYOUTS
        ],
        partial(load_uploaded_stadiums, staged_df, staging_dir),
    )
    return _build_raw_inputs(*parsed_dfs, scope=UPLOAD_SCOPE)


def read_stadiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stadium list, returning an empty DataFrame if it is missing or unreadable.

    The list is materialized eagerly so that a corrupt file cannot fail a downstream step.
    """
    try:
        if not _has_text_files(spark, data_dir):
            return materialize(feed.stadiums(spark, data_dir))
        text_df = spark.read.text(f"{data_dir}/{STADIUMS_PATH}", wholetext=True).toDF(
            "file_text"
        )
        return explode_stadium_entries(materialize(parse_stadium_lists(text_df)))
    except (PySparkException, Py4JJavaError) as error:
        if not any(error_class in str(error) for error_class in _READ_ERROR_CLASSES):
            raise
        log.warning("the stadium list of %s is missing or cannot be read", data_dir)
        return create_empty_df(spark, RAW_STADIUMS)


def _build_raw_inputs(
    deliveries: DataFrame,
    matches: DataFrame,
    points: DataFrame,
    stadiums: DataFrame,
    scope: Schema,
) -> RawInputs:
    return RawInputs(
        deliveries,
        matches.withColumnsRenamed(_MATCH_COLUMN_RENAMES),
        points.withColumnsRenamed(_POINTS_COLUMN_RENAMES),
        stadiums,
        scope,
    )


def _number_lines(text_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Number each ``line`` of text files read in parallel splits and attach its file's ``header``.

    ``line_no`` counts within a ``file``; ``position`` counts across all files, ordered by name.
    """
    split_keys = ["file", "split"]
    position_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    ]
    lines_df = materialize(
        text_df.select(*position_cols, "value").toDF(*split_keys, "slot", "line")
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("slot").alias("last")
    )
    file_offset = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    blocks_df = with_range_blocks(splits_df, split_keys)
    offsets_df = with_running_sums(
        blocks_df, [], ["_block"], split_keys, {"in_all": col("lines")}
    )
    offset_lookup = BulkLookup(
        offsets_df.select(*split_keys, "last", "in_all", file_offset.alias("in_file")),
        split_keys,
    )
    numbered_df = offset_lookup.attach(lines_df).selectExpr(
        "file",
        "slot - last + in_file AS line_no",
        "slot - last + in_all AS position",
        "line",
    )
    first_lines_df = numbered_df.filter("line_no = 1").selectExpr(
        "file", "line AS first_line"
    )
    headers_df = with_header_names(first_lines_df).select(
        "file", header_shape(layout).alias("header")
    )
    return BulkLookup(headers_df, ["file"]).attach(numbered_df)


def _load_csv_file(
    spark: SparkSession, data_dir: str, layout: CsvLayout, staging_dir: str | None
) -> DataFrame:
    """Stage a CSV file, or a folder of them each with a header, and return the accepted rows."""
    lines_df = _number_lines(spark.read.text(f"{data_dir}/{layout.path}"), layout)
    is_rejected = col("rejection").isNotNull()
    stored = store_with_quarantine(
        parse_csv_lines(lines_df, layout),
        is_rejected,
        staging_dir,
        f"{layout.name}_lines",
    )
    return stored.accepted.select(col("position").alias("line_no"), *layout.schema)
