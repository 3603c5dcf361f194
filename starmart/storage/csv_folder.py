"""Read and write CSV folders so that string values round-trip losslessly.

Spark's defaults trim values, escape quotes with a backslash and read empty strings as null. These
files follow RFC 4180 instead, with null written as an empty field and an empty string as ``""``.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted values may contain line breaks, so the files are not splittable; this caps their size.
ROWS_PER_FILE = 1_000_000


def write_csv_folder(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite ``path`` with CSV files, each with a header and at most ``rows_per_file`` rows."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path)


def read_csv_folder(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a folder written by ``write_csv_folder``."""
    # An unquoted empty field is always null. A quoted one is also null unless nullValue is
    # non-empty, so use a random sentinel that does not occur in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path)


def create_header_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader that loads any tool's CSV files as strings and fails on a header mismatch."""
    read_options = {
        name: value for name, value in _CSV_OPTIONS.items() if name != "lineSep"
    }
    return spark.read.options(**read_options, multiLine=True, enforceSchema=False)
