"""Split a historical feed into incremental loads by arrival time, to backfill a table."""

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit


def split_by_received_at(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those received before ``cutoff`` (e.g. ``2023-01-01``) and at or after it."""
    is_before_cutoff = col("received_at") < lit(cutoff).cast("timestamp_ntz")
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _file_name(df: DataFrame) -> Column:
    """Return each row's source file name, or an empty string if ``df`` is not a file scan."""
    try:
        return df.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return lit("")


def iter_yearly_loads(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each calendar year of ``received_at`` with its rows, oldest first.

    Spark does not push ``timestamp_ntz`` predicates down to Parquet, so the aggregation that finds
    the years also collects each year's source files, and each load reads only those files.
    """
    file_name = _file_name(df)
    files_by_year_df = df.groupBy(F.year("received_at")).agg(collect_set(file_name))
    for year, file_names in sorted(files_by_year_df.collect()):
        _, since_year_start_df = split_by_received_at(
            df.filter(file_name.isin(file_names)), f"{year:04d}-01-01"
        )
        year_df, _ = split_by_received_at(since_year_start_df, f"{year + 1:04d}-01-01")
        yield year, year_df
