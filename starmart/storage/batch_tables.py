"""Parquet tables that commit one named batch at a time, exactly once.

Each batch is written to its own folder and becomes visible once its commit marker exists::

    table/commit=0/part-...parquet
    table/commit=1/part-...parquet
    table/_commits/0000000000-2022
    table/_commits/0000000001-2023

Committed files are immutable. An interrupted write leaves the table unchanged, and a batch whose
name already has a commit marker is skipped. Each table supports a single writer.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, shiftright, struct, xxhash64

from starmart.operators.id_ranges import build_interval_filter
from starmart.operators.id_sets import IdSet
from starmart.operators.joins import BulkLookup, lookup
from starmart.operators.mapping import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)
from starmart.session import default_settings
from starmart.storage import files
from starmart.storage.scratch import overwrite

# Optional flag column for rows that replace nothing in a keyed table, such as inserts of new keys.
# Setting it saves readers from looking for superseded versions of those rows.
NEW_KEY = "_new_key"

_SNAPSHOT = "_snapshot"

# Files are sorted and Parquet skips data by page, so a lookup reads about this many rows per file.
_ROWS_PER_PAGE = 2_000

# A block is 1024 consecutive ids. Its rows are related and compress well when co-located.
_ID_BLOCK_BITS = 10

# Partition sizes are measured compressed; feed rows take about ten times as much space in a sort.
_REBALANCE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}

# A filter on stored rows that depends only on their key columns.
Selection = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    number: int
    batch: str


class AppendTable:
    """An append-only table, optimized for lookups on its ``cluster_by`` column.

    With ``rebalance``, each batch is sorted in partitions of bounded size. This co-locates all rows
    with the same id, so it is intended for tables with few rows per id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        cluster_by: str,
        rebalance: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.cluster_by = cluster_by
        self.rebalance = rebalance

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return any(commit.batch == batch for commit in self._commits())

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits()

    def commit(self, batch: str, df: DataFrame) -> None:
        """Append ``df`` as the named batch, unless that batch is already committed."""
        if not self.has(batch):
            with self._new_commit(batch) as commit_number:
                self._write(
                    commit_number, self._in_portions(conform_to_schema(df, self.schema))
                )

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by the named batch."""
        commits = [commit for commit in self._commits() if commit.batch == batch]
        return self._scan(self.path, self.schema, commits).select(*self.schema)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current table, or its state just after the batch ``as_of`` was committed."""
        commits = self._commits()
        if as_of is not None:
            commits = commits[: [commit.batch for commit in commits].index(as_of) + 1]
        return self._rows(commits, lambda df: df)

    def read_around(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows whose ``cluster_by`` id is in ``lookup_df``, plus some with nearby ids.

        Parquet statistics let the scan skip the rest of a long history, including gaps between old
        and new ids, but never gaps between two ids in the same block.
        """
        return self._rows(self._commits(), self._around(lookup_df))

    def read_between(self, intervals_df: DataFrame) -> DataFrame:
        """Read like ``read_around``, for id ranges given as a start and an end column, in order."""
        return self._rows(self._commits(), self._between(intervals_df))

    def read_ids(self, ids: IdSet) -> DataFrame:
        """Read the rows whose ``cluster_by`` value is in ``ids``."""
        return self._rows(self._commits(), ids.select)

    def _around(self, lookup_df: DataFrame) -> Selection:
        return self._between(lookup_df.select(self.cluster_by, self.cluster_by))

    def _between(self, intervals_df: DataFrame) -> Selection:
        range_filter = (
            build_interval_filter(self.cluster_by, intervals_df)
            if self._commits()
            else lit(False)
        )
        return lambda df: df.filter(range_filter)

    def _commits(self) -> list[_Commit]:
        marker_names = files.list_names(self.spark, f"{self.path}/_commits")
        marker_parts = (
            name.split("-", 1) for name in marker_names if name[0].isdigit()
        )
        return [_Commit(int(number), unquote(batch)) for number, batch in marker_parts]

    @contextmanager
    def _new_commit(self, batch: str) -> Iterator[int]:
        """Yield the next commit number, then create the commit marker if the write succeeds."""
        commit_number = max(
            (commit.number + 1 for commit in self._commits()), default=0
        )
        yield commit_number
        marker_path = (
            f"{self.path}/_commits/{commit_number:010d}-{quote(batch, safe='')}"
        )
        files.write_json(self.spark, marker_path, {"batch": batch})

    def _in_portions(self, df: DataFrame) -> DataFrame:
        """Rebalance a batch, if enabled, into as many advisory-sized partitions as it needs.

        A task holds all the rows it sorts, and one split of compressed input can contain millions.
        """
        if not self.rebalance:
            return df
        key = col(self.cluster_by)
        partition_key = (
            shiftright(key, _ID_BLOCK_BITS)
            if self.schema[self.cluster_by] == "bigint"
            else key
        )
        return (
            df.withColumn("_run", partition_key).hint("rebalance", "_run").drop("_run")
        )

    def _write(self, commit_number: int, df: DataFrame) -> DataFrame:
        commit_dir = f"{self.path}/commit={commit_number}"
        writer = df.sortWithinPartitions(self.cluster_by).write.mode("overwrite")
        with default_settings(df.sparkSession, _REBALANCE_SETTINGS):
            writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
                commit_dir
            )
        return self.spark.read.schema(df.schema).parquet(commit_dir)

    def _rows(self, commits: Sequence[_Commit], key_filter: Selection) -> DataFrame:
        return key_filter(self._scan(self.path, self.schema, commits)).select(
            *self.schema
        )

    def _scan(
        self, path: str, columns: Schema, commits: Sequence[_Commit]
    ) -> DataFrame:
        schema = {**columns, "commit": "int"}
        if not commits:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", path)
        return reader.parquet(*[f"{path}/commit={commit.number}" for commit in commits])


class KeyedTable(AppendTable):
    """A merge-on-read table where a batch replaces all earlier rows for its keys, even null keys.

    An upsert writes only the changed rows and records their keys under ``_replaced``; readers
    filter out superseded rows. After ``snapshot_every`` batches the current rows are compacted
    into a full snapshot, which bounds the read overhead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        snapshot_every: int = 100,
        rebalance: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, cluster_by=key[0], rebalance=rebalance)
        self.key = {name: schema[name] for name in key}
        self.snapshot_every = snapshot_every

    def commit(
        self, batch: str, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``. If given, ``replacing`` sets the keys whose earlier rows are deleted."""
        if self.has(batch):
            return
        if len(_get_commits_since_snapshot(self._commits())) > self.snapshot_every:
            with self._new_commit(_SNAPSHOT) as commit_number:
                self._write(commit_number, self._in_key_order())
        flagged_df = df if NEW_KEY in df.columns else df.withColumn(NEW_KEY, lit(False))
        with self._new_commit(batch) as commit_number:
            typed_df = conform_to_schema(
                flagged_df, {**self.schema, NEW_KEY: "boolean"}
            )
            stored_df = self._write(commit_number, self._in_portions(typed_df))
            if commit_number > 0:
                replaced_df = (
                    stored_df.filter(f"NOT {NEW_KEY}")
                    if replacing is None
                    else replacing
                )
                keys_df = (
                    replaced_df.select(*self.key)
                    .distinct()
                    .sortWithinPartitions(self.cluster_by)
                )
                overwrite(keys_df, f"{self.path}/_replaced/commit={commit_number}")

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows whose key appears in ``lookup_df``."""
        range_filter = self._around(lookup_df)
        keys_df = lookup_df.select(*self.key).distinct()
        return self._rows(
            self._commits(),
            lambda df: lookup(range_filter(df), keys_df, keys_df.columns, "left_semi"),
        )

    def read_versions_around(self, lookup_df: DataFrame) -> DataFrame:
        """Read like ``read_around``, but include superseded row versions.

        At least the versions replaced by the latest batch are returned.
        """
        return super()._rows(
            _get_commits_since_snapshot(self._commits()), self._around(lookup_df)
        )

    def _in_key_order(self) -> DataFrame:
        """Range-partition the current rows by key; a row hash lets a hot key span partitions."""
        return self.read().repartitionByRange(*self.key, xxhash64(*self.schema))

    def _rows(self, commits: Sequence[_Commit], key_filter: Selection) -> DataFrame:
        commits = _get_commits_since_snapshot(commits)
        if len(commits) <= 1:
            return super()._rows(commits, key_filter)
        key = struct(*self.key).alias("_stored_key")
        replaced_df = key_filter(
            self._scan(f"{self.path}/_replaced", self.key, commits[1:])
        )
        last_replaced_df = replaced_df.groupBy(key).agg(expr("max(commit) AS _last"))
        versions_df = key_filter(self._scan(self.path, self.schema, commits)).select(
            "*", key
        )
        joined_df = BulkLookup(last_replaced_df, ["_stored_key"]).attach(versions_df)
        return joined_df.filter("_last IS NULL OR _last <= commit").select(*self.schema)


def _get_commits_since_snapshot(commits: Sequence[_Commit]) -> Sequence[_Commit]:
    start = max(
        (i for i, commit in enumerate(commits) if commit.batch == _SNAPSHOT), default=0
    )
    return commits[start:]
