"""Tests for CSV folders, scratch tables and tables built from batch commits."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import Context
from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from starmart.operators.concurrency import run_concurrently
from starmart.storage import scratch
from starmart.storage.batch_tables import AppendTable, KeyedTable
from starmart.storage.csv_folder import read_csv_folder, write_csv_folder
from starmart.storage.warehouse import IncompleteTableError, Warehouse
from tests.support.faults import (
    InjectedFailure,
    get_file_mtimes,
    stop,
    stopping_at_commit,
)
from tests.support.results import assert_same_rows, collect_sorted_rows

SCHEMA = {"key": "bigint", "value": "string"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key bigint, value string")


def test_csv_folder_round_trips_arbitrary_text(spark, tmp_path):
    rng = Random(0)
    tokens = [
        '"',
        ",",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "é",
        "\0",
        "﻿",
        "null",
    ]
    texts = [None, "", *("".join(rng.choices(tokens, k=n % 4 + 1)) for n in range(600))]
    records = [
        (text, rng.choice(texts), rng.choice([None, 2**63 - 1])) for text in texts
    ]
    df = spark.createDataFrame(
        [*records, (None, None, None)], "a string, b string, n bigint"
    )
    write_csv_folder(df, str(tmp_path))
    assert_same_rows(
        read_csv_folder(spark, str(tmp_path), df.schema).collect(), df.collect()
    )


def test_read_raises_after_failed_overwrite(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.write("numbers", spark.range(3), "first").row_count == 3
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(3).selectExpr(
            "string(raise_error('made-up failure')) AS id"
        )
        warehouse.write("numbers", failing_df, "second")
    with pytest.raises(IncompleteTableError):
        warehouse.read("numbers")


def test_table_is_incomplete_once_overwrite_starts(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path), "csv")
    warehouse.write("numbers", spark.range(3), "first")
    monkeypatch.setattr("starmart.storage.warehouse.write_csv_folder", stop)
    with pytest.raises(InjectedFailure):
        warehouse.write("numbers", spark.range(4), "second")
    assert warehouse.stamp("numbers") is None


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folder_uses_cluster_checkpoint_dir():
    folder = scratch.new_scratch_folder(make_session("yarn", "hdfs:///shared/"))
    assert folder.startswith("hdfs:///shared/starmart-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(make_session("yarn", None))


def test_cleanup_deletes_only_intermediates_created_in_scope(spark):
    existing_df = scratch.materialize(spark.range(1))
    with scratch.discarding_intermediates(spark):
        intermediate_df = scratch.materialize(spark.range(2))
        stored_df = scratch.store(intermediate_df, None, "kept")
    assert not Path(urlparse(intermediate_df.inputFiles()[0]).path).parent.exists()
    assert (existing_df.count(), stored_df.count()) == (1, 2)


def test_cleanup_covers_own_threads_but_not_other_jobs(spark):
    with ThreadPoolExecutor() as pool, scratch.discarding_intermediates(spark):
        other_job_df = pool.submit(
            Context().run, scratch.materialize, spark.range(1)
        ).result()
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(2))
        )
    assert not Path(urlparse(scoped_df.inputFiles()[0]).path).parent.exists()
    assert other_job_df.count() == 1


def test_append_commit_is_idempotent(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "key")
    for batch_id in ("a/b", "c", "a/b"):
        table.commit(batch_id, rows((1, batch_id)))
    assert collect_sorted_rows(table.read()) == [(1, "a/b"), (1, "c")]


def test_upsert_replaces_all_rows_per_key_without_rewriting_files(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit("first", rows((None, "a"), (1, "a"), (1, "b"), (2, "a")))
    mtimes_before = get_file_mtimes(tmp_path)
    table.commit("second", rows((None, "c"), (1, "c"), (3, "c")))
    table.commit("third", rows((3, "d"), (3, "d")))
    assert collect_sorted_rows(table.read()) == [
        (None, "c"),
        (1, "c"),
        (2, "a"),
        (3, "d"),
        (3, "d"),
    ]
    assert collect_sorted_rows(table.read(as_of="second")) == [
        (None, "c"),
        (1, "c"),
        (2, "a"),
        (3, "c"),
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_interrupted_commit_leaves_table_unchanged(spark, tmp_path, rows):
    table = KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"])
    table.commit("first", rows((1, "a")))
    with stopping_at_commit("table", 1, marker_written=False):
        table.commit("second", rows((1, "lost"), (2, "lost")))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.commit("second", rows((1, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "b")]


def test_snapshots_limit_number_of_folders_read(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    for batch_id in range(1, 7):
        table.commit(str(batch_id), rows((0, str(batch_id)), (batch_id, "new")))
    table.commit("1", rows((0, "again")))
    assert collect_sorted_rows(table.read()) == [
        (0, "6"),
        *[(key, "new") for key in range(1, 7)],
    ]
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3
