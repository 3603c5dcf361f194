"""Check that tasks never buffer a whole input split and steps avoid unnecessary reads and writes."""

import pyarrow.parquet as pq

from starmart.catalog import JOBS
from starmart.operators.id_sets import IdSet
from starmart.session import default_settings
from starmart.sources import feed
from starmart.sources.loads import iter_yearly_loads
from starmart.storage import quarantine, scratch
from tests.support.faults import settings
from tests.support.results import collect_sorted_rows
from tests.support.tables import (
    NOON,
    add_file,
    make_ball,
    make_match_line,
    write_tables,
)


def test_quarantine_enables_concurrent_writers_on_unconfigured_session(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []

    def overwrite_spy(*args):
        writer_limits.append(int(spark.conf.get(conf_key)))
        return scratch.overwrite(*args)

    monkeypatch.setattr(quarantine, "overwrite", overwrite_spy)
    balls = [make_ball(1), make_ball(2, runs_off_bat=44)]
    data_dir = write_tables(
        tmp_path, raw_deliveries=balls, raw_matches=[make_match_line(1)]
    )
    with settings(spark, {conf_key: "0"}):
        spark.conf.unset(conf_key)
        assert collect_sorted_rows(
            JOBS["delivery_quarantine"](spark, data_dir), "delivery_id"
        ) == [(2,)]
        assert spark.conf.get(conf_key, None) is None
    assert len(writer_limits) == 1 and writer_limits[0] > 2


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    first, second = (
        default_settings(spark, {"starmart.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("starmart.example") == "on"
    assert spark.conf.get("starmart.example", None) is None


def assert_sorted_in_batches(spark, base_dir, job_name, table_name):
    ids = list(range(0, 64_000, 100))
    data_dir = write_tables(
        base_dir / "in", raw_deliveries=[make_ball(n) for n in reversed(ids)]
    )
    JOBS[job_name](spark, data_dir, str(base_dir))
    files = base_dir.glob(f"{table_name}/commit=0/part-*")
    ids_per_file = [pq.read_table(file)["delivery_id"].to_pylist() for file in files]
    assert sorted(n for delivery_ids in ids_per_file for n in delivery_ids) == ids
    assert all(delivery_ids == sorted(delivery_ids) for delivery_ids in ids_per_file)
    assert max(map(len, ids_per_file)) < len(ids) / 2


def test_scoreboard_sorts_single_split_across_tasks(spark, tmp_path, many_partitions):
    assert_sorted_in_batches(
        spark, tmp_path, "stream_live_scoreboard", "scoreboard_balls"
    )


def test_delivery_dedup_sorts_single_split_across_tasks(
    spark, tmp_path, many_partitions
):
    assert_sorted_in_batches(
        spark, tmp_path, "stream_delivery_dedup", "distinct_deliveries"
    )


def test_split_by_small_id_set_does_not_materialize_copy(spark):
    df = scratch.materialize(spark.createDataFrame([(1,), (2,), (2,)], "id bigint"))
    duplicates_df, remaining_df = IdSet.repeated(df, "id").split(df)
    assert (collect_sorted_rows(duplicates_df), collect_sorted_rows(remaining_df)) == (
        [(2,), (2,)],
        [(1,)],
    )
    assert set(df.inputFiles()) <= set(remaining_df.inputFiles())


def test_yearly_load_reads_only_files_containing_its_year(spark, tmp_path):
    next_year = NOON.replace(year=2023)
    add_file(tmp_path, "raw_deliveries", [make_ball(1)])
    add_file(
        tmp_path, "raw_deliveries", [make_ball(2), make_ball(3, received_at=next_year)]
    )
    add_file(tmp_path, "raw_deliveries", [make_ball(4, received_at=next_year)])
    table_dir = tmp_path / "raw_deliveries.parquet"
    (table_dir / "part-1.parquet").rename(table_dir / "two years, 100%.parquet")
    loads = dict(iter_yearly_loads(feed.deliveries(spark, str(tmp_path))))
    assert collect_sorted_rows(loads[2023], "delivery_id") == [(3,), (4,)]
    (table_dir / "part-2.parquet").write_text("made up: reading this would fail")
    assert collect_sorted_rows(loads[2022], "delivery_id") == [(1,), (2,)]


def test_yearly_loads_support_dataframes_without_input_files(spark):
    df = spark.range(2).selectExpr("id", "make_timestamp_ntz(2022 + id, 1, 1, 0, 0, 0)")
    loads = iter_yearly_loads(df.toDF("id", "received_at"))
    assert {year: collect_sorted_rows(year_df, "id") for year, year_df in loads} == {
        2022: [(0,)],
        2023: [(1,)],
    }
