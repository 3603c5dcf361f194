"""Deduplicate records by keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from starmart.operators.joins import split_hot_keys

# Each block (the _run column) spans 1024 consecutive ids.
_ID_BLOCK_BITS = 10


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest version for each key, preserving nulls.

    Uses an aggregation so that duplicates are reduced map-side before the shuffle.
    """
    latest = expr(f"max_by(struct({', '.join(columns)}), {version_column}) AS latest")
    return df.groupBy(*keys).agg(latest).selectExpr(*keys, "latest.*")


def get_latest_per_id(
    df: DataFrame, id_column: str, version_column: str, columns: Sequence[str]
) -> DataFrame:
    """Like ``get_latest_per_key``, for non-null ids where adjacent ids belong to related rows.

    Rows are shuffled once, by blocks of consecutive ids, so related rows stay co-located and a
    downstream aggregation needs no second full shuffle. Hot blocks with many duplicates are first
    detected by a count over the id column, then deduplicated map-side instead.
    """
    projected = df.selectExpr(id_column, version_column, *columns)
    with_blocks = projected.withColumn("_run", shiftright(id_column, _ID_BLOCK_BITS))
    hot_df, remaining_df, _ = split_hot_keys(with_blocks, ["_run"])
    deduped = get_latest_per_key(
        remaining_df.repartition("_run"), [id_column, "_run"], version_column, columns
    )
    return deduped.drop("_run").union(
        get_latest_per_key(hot_df, [id_column], version_column, columns)
    )
