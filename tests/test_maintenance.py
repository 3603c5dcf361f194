"""Tests that merges are idempotent, order-independent and resumable, and rewrite only affected data."""

from datetime import datetime

import pytest

from starmart.catalog import JOBS
from starmart.maintenance import monthly_batting
from starmart.maintenance.balls import merge_balls
from starmart.sources import feed
from starmart.sources.loads import split_by_received_at, iter_yearly_loads
from starmart.storage.ledger import ChangedInputError
from starmart.storage.scratch import overwrite
from tests.support.faults import get_file_mtimes, stopping_at_commit
from tests.support.results import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import (
    NOON,
    add_file,
    make_ball,
    make_match_line,
    write_tables,
)

STORED_TABLES = {
    "delivery_corrections_upsert": "current_balls",
    "late_match_rekey": "keyed_balls",
    "match_dim_upsert": "current_matches",
    "players_dim_stable_ids": "stable_players",
    "player_stats_merge": "player_figures",
}
LATE = datetime(2024, 3, 1)


@pytest.mark.parametrize(("name", "table"), STORED_TABLES.items())
@pytest.mark.side_by_side
def test_interrupted_load_resumes_without_double_counting(
    spark, messy_dir, tmp_path, name, table
):
    for marker_written in (False, True):
        with stopping_at_commit(table, 1, marker_written):
            JOBS[name](spark, messy_dir, str(tmp_path))
    committed_mtimes = get_file_mtimes(tmp_path / table)

    assert_matches_sql_definition(
        JOBS[name](spark, messy_dir, str(tmp_path)), name, messy_dir
    )
    assert committed_mtimes.items() <= get_file_mtimes(tmp_path / table).items()


@pytest.mark.parametrize(("name", "table"), STORED_TABLES.items())
@pytest.mark.side_by_side
def test_incremental_run_ingests_new_files_for_loaded_years(
    spark, messy, tmp_path, name, table
):
    incremental_tables = ("raw_deliveries", "raw_matches")
    data_dir = write_tables(
        tmp_path / "in", **messy | {raw: messy[raw][::2] for raw in incremental_tables}
    )

    def run_job():
        return JOBS[name](spark, data_dir, str(tmp_path))

    initial_rows = collect_sorted_rows(run_job())
    for raw in incremental_tables:
        add_file(data_dir, raw, messy[raw][1::2])
    commit_count = len(list(tmp_path.glob(f"{table}/commit=*")))
    with stopping_at_commit(table, commit_count, marker_written=True):
        run_job()
    add_file(
        data_dir,
        "raw_deliveries",
        [make_ball(12_345, striker="A Newcomer", received_at=LATE)],
    )

    result_df = run_job()

    if name == "players_dim_stable_ids":
        names = {
            row.player_name for row in JOBS["players_dim"](spark, data_dir).collect()
        }
        assert (
            set(initial_rows) < set(collect_sorted_rows(result_df))
            and {row[0] for row in collect_sorted_rows(result_df)} == names
        )
        assert collect_sorted_rows(result_df, "player_id") == [
            (n + 1,) for n in range(len(names))
        ]
    else:
        assert_matches_sql_definition(result_df, name, data_dir)
    committed_mtimes = get_file_mtimes(tmp_path / table)
    assert (
        collect_sorted_rows(run_job()) == collect_sorted_rows(result_df)
        and get_file_mtimes(tmp_path / table) == committed_mtimes
    )


def test_rejects_file_modified_after_ingestion(spark, tmp_path):
    for folder, balls in (
        ("in", [make_ball(1)]),
        ("other", [make_ball(1), make_ball(2)]),
    ):
        add_file(tmp_path / folder, "raw_deliveries", balls)
    JOBS["player_stats_merge"](spark, f"{tmp_path}/in", f"{tmp_path}/out")
    part_file = "raw_deliveries.parquet/part-0.parquet"
    (tmp_path / "in" / part_file).write_bytes(
        (tmp_path / "other" / part_file).read_bytes()
    )
    with pytest.raises(ChangedInputError):
        JOBS["player_stats_merge"](spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_merge_handles_out_of_order_and_replayed_batches(spark, messy_dir, tmp_path):
    table = feed.current_ball_table(spark, str(tmp_path), "striker")
    batches = [
        batch_df for _, batch_df in iter_yearly_loads(feed.deliveries(spark, messy_dir))
    ]
    for batch_id, batch_df in enumerate([*reversed(batches), batches[1]]):
        merge_balls(table, str(batch_id), batch_df)
    _, expected = run_sql(
        messy_dir,
        """SELECT delivery_id, last(striker ORDER BY received_at), max(received_at),
               min(received_at)
           FROM raw_deliveries GROUP BY delivery_id""",
    )
    assert_same_rows(table.read().collect(), expected)


def test_merge_handles_nulls_duplicates_extreme_ids_and_empty_batches(spark, tmp_path):
    min_id, max_id = -(2**63), 2**63 - 1
    corrections = [
        make_ball(n, striker=None, received_at=LATE)
        for n in (min_id, 1_000, max_id, max_id)
    ]
    batches = [
        [],
        [
            make_ball(min_id),
            *[make_ball(7)] * 3,
            make_ball(1_000),
            make_ball(max_id),
            make_ball(None),
        ],
        [],
        [*corrections, make_ball(1_001, striker="", received_at=LATE), make_ball(None)],
    ]
    table = feed.current_ball_table(spark, f"{tmp_path}/table", "striker")
    for batch_id, balls in enumerate(batches):
        add_file(tmp_path / str(batch_id), "raw_deliveries", balls)
        merge_balls(
            table, str(batch_id), feed.deliveries(spark, f"{tmp_path}/{batch_id}")
        )
    assert collect_sorted_rows(table.read()) == [
        *[(None, "Ash", NOON, NOON)] * 2,
        (min_id, None, LATE, NOON),
        (7, "Ash", NOON, NOON),
        (1_000, None, LATE, NOON),
        (1_001, "", LATE, LATE),
        (max_id, None, LATE, NOON),
    ]


def test_rekeying_rewrites_only_matches_with_changed_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        raw_deliveries=[
            make_ball(n, match_id=match)
            for n, match in enumerate([1, 2, 2, 3, 4, None])
        ],
        raw_points=[{"line_no": 1, "team": "Herons", "ranking": 5}],
        raw_matches=[
            make_match_line(1),
            make_match_line(2),
            make_match_line(3, received_at=LATE),
            make_match_line(9, match_number=2, team1="Herons", received_at=LATE),
        ],
    )
    outcomes_df = JOBS["late_match_rekey"](spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        outcomes_df, "match_id", "new_key", "ball_rows", "outcome"
    ) == [
        (1, "S2023-0-M1", 1, "kept"),
        (2, "S2023-5-M2", 2, "rekeyed"),
        (3, "S2023-0-M3", 1, "resolved"),
        (4, "Unknown-4", 1, "orphan"),
    ]
    rewritten_df = spark.read.parquet(f"{tmp_path}/keyed_balls/commit=1")
    assert collect_sorted_rows(rewritten_df, "match_number") == [(2,), (2,), (3,)]


def test_backfill_clears_stale_partition_and_preserves_unaffected_partitions(
    spark, tmp_path
):
    balls = [
        make_ball(1, start_date="2022-10-01", runs_off_bat=1),
        make_ball(2, start_date="2022-11-01", runs_off_bat=2),
        make_ball(2, start_date="TBC", runs_off_bat=3, received_at=LATE),
    ]
    data_dir = write_tables(tmp_path / "in", raw_deliveries=balls)
    path = tmp_path / "monthly"
    history_df = monthly_batting.with_play_month(feed.deliveries(spark, data_dir))
    initial_df, incremental_df = split_by_received_at(history_df, "2024-01-01")
    overwrite(monthly_batting.monthly_totals(initial_df), str(path), "play_month")
    october_mtimes = get_file_mtimes(path / "play_month=2022-10")

    affected_months = monthly_batting.find_affected_months(history_df, incremental_df)
    monthly_batting.overwrite_month_partitions(history_df, affected_months, str(path))

    assert affected_months == ["2022-11", "unknown"]
    assert (
        october_mtimes
        and get_file_mtimes(path / "play_month=2022-10") == october_mtimes
    )
    stored_rows = collect_sorted_rows(
        spark.read.parquet(str(path)), "play_month", "runs"
    )
    assert stored_rows == [("2022-10", 1), ("unknown", 3)]


def test_bookmarked_load_skips_committed_files(spark, tmp_path):
    def load_and_get_row_counts():
        summary_df = JOBS["bookmarked_delivery_load"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_rows(summary_df, "row_count")

    add_file(tmp_path, "raw_deliveries", [make_ball(1), make_ball(1)])
    assert load_and_get_row_counts() == [(2,)]
    committed_file = tmp_path / "raw_deliveries.parquet" / "part-0.parquet"
    committed_file.write_text("made up: reading this again would fail")
    assert load_and_get_row_counts() == [(2,)]
    add_file(tmp_path, "raw_deliveries", [make_ball(2)])
    assert load_and_get_row_counts() == [(3,)]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, messy_dir, tmp_path):
    JOBS["delivery_quarantine"](spark, messy_dir, str(tmp_path))
    deliveries_df = feed.deliveries(spark, messy_dir)
    stored_df = spark.read.parquet(f"{tmp_path}/checked_deliveries")
    assert collect_sorted_rows(
        stored_df, *deliveries_df.columns
    ) == collect_sorted_rows(deliveries_df)
    assert stored_df.select("quarantined").distinct().count() == 2
