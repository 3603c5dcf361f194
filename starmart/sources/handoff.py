"""Exchange tables with jobs that only support CSV."""

from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from starmart.operators.mapping import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)
from starmart.sources import feed
from starmart.storage import files
from starmart.storage.csv_folder import (
    create_header_csv_reader,
    read_csv_folder,
    write_csv_folder,
)
from starmart.storage.scratch import resolve_output_folder

HANDOFF_SCHEMA: Schema = {
    "delivery_id": "bigint",
    "match_id": "bigint",
    "venue": "string",
    "innings": "bigint",
    "ball": "double",
    "batting_team": "string",
    "bowling_team": "string",
    "striker": "string",
    "non_striker": "string",
    "bowler": "string",
    "runs_off_bat": "bigint",
    "extras": "bigint",
    "wides": "double",
    "legbyes": "double",
    "byes": "double",
    "noballs": "double",
    "wicket_type": "string",
    "player_dismissed": "string",
}

# Spark includes files with these prefixes in inputFiles(), but never scans them.
_SUMMARY_FILES = ("_metadata", "_common_metadata")


def _cast_to_schema(untyped_df: DataFrame, schema: Schema) -> DataFrame:
    normalized_df = untyped_df.select(
        *[nullif(name, lit("")).alias(name) for name in schema]
    )
    return conform_to_schema(normalized_df, schema)


def read_untyped_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV folder as strings and cast them; empty fields and invalid numbers become null."""
    return _cast_to_schema(
        read_csv_folder(spark, path, to_ddl(dict.fromkeys(schema, "string"))), schema
    )


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the non-empty files in a folder by their header line.

    A Spark scan cannot stop after the first line of each file, so the files are opened directly.
    """
    inputs = map(unquote, sorted(spark.read.text(path).inputFiles()))
    paths = [
        file
        for file in inputs
        if not file.rpartition("/")[2].startswith(_SUMMARY_FILES)
    ]
    files_by_header = defaultdict(list)
    for file, header in zip(paths, files.read_first_lines(spark, paths), strict=True):
        if header is not None:
            files_by_header[header].append(file)
    return list(files_by_header.values())


def read_csv_with_header(
    spark: SparkSession, path: str, schema: Schema, optional: Schema
) -> DataFrame:
    """Read a CSV folder like ``read_untyped_csv``, resolving columns from each file's header.

    Extra columns are ignored unless listed in ``optional``. A missing column raises an error.
    """
    dfs = [
        create_header_csv_reader(spark).csv(group)
        for group in _group_files_by_header(spark, path)
    ]
    optional_cols = {
        name: dtype
        for name, dtype in optional.items()
        if dfs and name in dfs[0].columns
    }
    output_schema = {**optional_cols, **schema}
    typed_dfs = (_cast_to_schema(df, output_schema) for df in dfs)
    return reduce(DataFrame.union, typed_dfs, create_empty_df(spark, output_schema))


def delivery_csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deliveries feed as a CSV folder and read it back as an untyped consumer would.

    All values round-trip unchanged, except that empty strings become null.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/deliveries_csv"
    write_csv_folder(feed.deliveries(spark, data_dir).select(*HANDOFF_SCHEMA), path)
    return read_untyped_csv(spark, path, HANDOFF_SCHEMA)
