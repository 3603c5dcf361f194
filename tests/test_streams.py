"""Streaming jobs produce the same final table regardless of how rows arrive or where a run fails."""

import os
from datetime import timedelta

import pytest

from starmart.catalog import JOBS
from starmart.streaming.monitoring import stream_feed_sessions
from starmart.streaming.publishing import stream_wicket_result_join
from starmart.streaming.scores import stream_live_scoreboard
from tests.support.faults import get_file_mtimes, stopping_at_commit
from tests.support.results import assert_matches_sql_definition, collect_sorted_rows
from tests.support.tables import (
    NOON,
    add_file,
    make_ball,
    make_match_line,
    write_tables,
)

STORED_TABLES = {
    "bookmarked_delivery_load": "loaded_deliveries",
    "incremental_player_stats": "live_player_stats",
    "stream_live_scoreboard": "scoreboard",
    "stream_upload_trigger": "upload_decisions",
    "stream_delivery_dedup": "distinct_deliveries",
    "stream_wicket_result_join": "wicket_results",
    "stream_venue_activity": "venue_activity",
    "stream_feed_sessions": "feed_sessions",
}


def slice_third(rows, index):
    return rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]


@pytest.mark.parametrize(("name", "table"), STORED_TABLES.items())
@pytest.mark.side_by_side
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, messy, tmp_path, name, table
):
    source_rows = {
        "raw_deliveries": messy["raw_deliveries"],
        "upload_files": sorted(messy["upload_files"], key=lambda file: file["file_id"]),
    }
    if name == "stream_wicket_result_join":
        source_rows["raw_matches"] = messy["raw_matches"]
    initial_rows = {
        source: slice_third(rows, 0) for source, rows in source_rows.items()
    }
    data_dir = write_tables(tmp_path / "in", **(messy | initial_rows))
    output_dir = tmp_path / "out"

    def run_job():
        return JOBS[name](spark, data_dir, str(output_dir))

    run_job()
    for batch_index, marker_written in [(1, False), (2, True)]:
        for source, rows in source_rows.items():
            add_file(data_dir, source, slice_third(rows, batch_index))
        with stopping_at_commit(table, batch_index, marker_written):
            run_job()
    mtimes_before = get_file_mtimes(output_dir)

    assert_matches_sql_definition(run_job(), name, data_dir)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_late_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    def run_dedup_and_count():
        return JOBS["stream_delivery_dedup"](
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()

    add_file(tmp_path, "raw_deliveries", [make_ball(1)])
    assert run_dedup_and_count() == 1
    add_file(tmp_path, "raw_deliveries", [make_ball(2)])
    old_mtime = NOON.timestamp()
    os.utime(
        tmp_path / "raw_deliveries.parquet" / "part-1.parquet", (old_mtime, old_mtime)
    )
    assert run_dedup_and_count() == 2


def test_correction_moves_ball_between_scoreboards(spark, tmp_path):
    corrected_at = NOON + timedelta(days=400)
    add_file(
        tmp_path,
        "raw_deliveries",
        [make_ball(1), make_ball(2, striker="Birch"), make_ball(900, innings=2)],
    )
    add_file(
        tmp_path,
        "raw_deliveries",
        [make_ball(2, match_id=7, runs_off_bat=4, received_at=corrected_at)],
    )
    add_file(
        tmp_path,
        "raw_deliveries",
        [make_ball(900, innings=None, received_at=corrected_at)],
    )
    scoreboard_df = stream_live_scoreboard(spark, str(tmp_path), files_per_batch=1)
    assert collect_sorted_rows(scoreboard_df) == [
        (1, 1, 0, 0, 1, 1, "Ash", "Cedar"),
        (7, 1, 4, 0, 1, 2, "Ash", "Cedar"),
    ]


def test_late_row_merges_two_stored_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*minute_offsets):
        rows = [
            make_ball(n, received_at=NOON + timedelta(minutes=offset))
            for n, offset in enumerate(minute_offsets)
        ]
        add_file(tmp_path / "in", "raw_deliveries", rows)
        sessions_df = stream_feed_sessions(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return [
            count
            for _, count in collect_sorted_rows(sessions_df, "first_at", "row_count")
        ]

    assert ingest_and_get_session_sizes(0, 30, 45.001) == [1, 1, 1]
    assert ingest_and_get_session_sizes(15) == [3, 1]


def test_wicket_result_join_has_inclusive_48_hour_bounds(spark, tmp_path):
    max_gap = timedelta(hours=48)
    epsilon = timedelta(microseconds=1)
    match_lines = [
        make_match_line(n, received_at=NOON + timedelta(days=n)) for n in range(4)
    ]
    wickets = [
        make_ball(
            n,
            match_id=line["line_no"],
            wicket_type="lbw",
            received_at=line["received_at"] + gap,
        )
        for line in match_lines
        for n, gap in enumerate(
            [-max_gap - epsilon, -max_gap, max_gap, max_gap + epsilon]
        )
    ]
    data_dir = write_tables(tmp_path, raw_deliveries=wickets, raw_matches=match_lines)
    pairs = collect_sorted_rows(
        stream_wicket_result_join(spark, data_dir), "line_no", "delivery_id"
    )
    assert pairs == [
        (line_no, delivery_id) for line_no in range(4) for delivery_id in (1, 2)
    ]


def test_stream_leaves_session_config_unchanged(spark, empty_dir):
    conf_before = spark.conf.getAll
    JOBS["stream_venue_activity"](spark, empty_dir)
    assert spark.conf.getAll == conf_before
    assert not spark.streams.active
