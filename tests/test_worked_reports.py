"""Test match, player name and upload reports on synthetic data against hand-calculated results."""

from datetime import date, datetime

import pytest

from starmart.catalog import JOBS
from tests.support.results import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    make_ball,
    make_match_line,
    make_upload_file,
    write_tables,
)

NEW_YEAR = datetime(2024, 1, 1)

MATCHES_CSV = "\r\n".join(
    [
        "VENUE,match_number,winner_runs,winner,Notes",
        '"The ""Mill"", Millford",4294967296,4294967296,,x',
        "",
        "Short,1",
        "Long,1,2,3,4,5",
        '"Open,1,2,3,4',
        " Park ,+7,-3,Otters,",
    ]
)
MATCH_UPLOADS = [
    make_upload_file(1, "raw/matches.csv", '"venue\nCut short'),
    make_upload_file(2, "raw/matches.csv", MATCHES_CSV),
    make_upload_file(3, "raw/old/matches.csv", MATCHES_CSV),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_head_to_head_uses_last_match_on_latest_valid_date(run):
    matches = [
        make_match_line(1, winner_runs=30),
        make_match_line(
            2, team1="Herons", team2="Otters", winner="Herons", winner_runs=0
        ),
        make_match_line(3, winner="", winner_runs=99, match_date="30/02/23"),
        make_match_line(4, team2="Gulls", winner_runs=5),
        make_match_line(
            5, match_number=4, team2="Gulls", winner="otters", match_date="2022-11-05"
        ),
        make_match_line(6, team2="Otters"),
        make_match_line(7, match_number=None),
    ]
    assert collect_sorted_rows(run("team_head_to_head", raw_matches=matches)) == [
        ("Gulls", "Otters", 1, 0, 0, 1, None, None, None),
        ("Herons", "Otters", 3, 1, 1, 1, 30, date(2022, 11, 5), "Herons"),
    ]


def test_toss_impact_subtotals_sum_to_grand_total(run):
    matches = [
        make_match_line(1, toss_winner="Otters", toss_decision="BAT"),
        make_match_line(2, toss_winner="Herons", toss_decision="bat"),
        make_match_line(3, toss_winner="Herons", toss_decision="field"),
        make_match_line(4, toss_winner="Otters", toss_decision="bowl"),
        make_match_line(5, toss_winner="Otters", toss_decision="bat", winner=""),
    ]
    assert_same_rows(
        run("toss_impact", raw_matches=matches).collect(),
        [
            (season, venue, *decision_stats)
            for season in ("2022/23", None)
            for venue in ("Mill Oval", None)
            for decision_stats in (
                ("bat", 2, 1, 0.5),
                ("field", 1, 0, 0.0),
                (None, 3, 1, 1 / 3),
            )
        ],
    )


def test_official_listed_twice_counts_as_two_appointments_and_one_match(run):
    matches = [
        make_match_line(
            1, umpire1="Oak", umpire2="Oak", reserve_umpire="N/A", match_type="Final"
        ),
        make_match_line(2, umpire1="Yew"),
        make_match_line(3, match_number=2, umpire1="", match_referee="Oak", venue=None),
        make_match_line(4, reserve_umpire="Oak", season=None, match_type="Semi Final"),
    ]
    assert collect_sorted_rows(run("officials_workload", raw_matches=matches)) == [
        (None, "Oak", 0, 1, 0, 1, 1, 1),
        ("2022/23", "Oak", 2, 0, 1, 2, 1, 1),
    ]


def test_par_scores_interpolate_percentiles_and_exclude_ties_from_successful_chases(
    run,
):
    totals = [
        (1, 1, 10),
        (2, 1, 20),
        (3, 1, 40),
        (4, 1, 80),
        (2, 2, 21),
        (3, 2, 40),
        (5, 2, 9),
    ]
    deliveries = [
        make_ball(
            n,
            match_id=match_id,
            innings=innings,
            runs_off_bat=None,
            extras=runs,
            venue="Ignored",
        )
        for n, (match_id, innings, runs) in enumerate(totals)
    ]
    matches = [make_match_line(n) for n in range(1, 6)]
    assert collect_sorted_rows(
        run("venue_par_scores", raw_deliveries=deliveries, raw_matches=matches)
    ) == [("Mill Oval", 4, 17.5, 30.0, 50.0, 1, 20)]


def test_geography_rollup_groups_missing_locations_as_unknown(run):
    deliveries = [
        *[make_ball(1, runs_off_bat=6)] * 2,
        make_ball(2, match_id=2, extras=2),
        make_ball(3, match_id=None),
    ]
    matches = [make_match_line(1), make_match_line(2, venue="Unlisted")]
    stadiums = [
        {"entry_no": 1, "venue": "Mill Oval", "state": "West", "country": "Isle"},
        {"entry_no": 2, "venue": "Mill Oval", "state": "East", "country": "Isle"},
    ]
    rollup_df = run(
        "geography_rollup",
        raw_deliveries=deliveries,
        raw_matches=matches,
        raw_stadiums=stadiums,
    )
    assert collect_sorted_rows(rollup_df) == [
        ("all", None, None, None, 4, 2, 14, 2, 21.0),
        ("country", "Isle", None, None, 2, 1, 12, 2, 36.0),
        ("country", "Unknown", None, None, 2, 1, 2, 0, 6.0),
        ("state", "Isle", "East", None, 2, 1, 12, 2, 36.0),
        ("state", "Unknown", "Unknown", None, 2, 1, 2, 0, 6.0),
        ("venue", "Isle", "East", "Mill Oval", 2, 1, 12, 2, 36.0),
        ("venue", "Unknown", "Unknown", "Unknown", 1, 0, 0, 0, 0.0),
        ("venue", "Unknown", "Unknown", "Unlisted", 1, 1, 2, 0, 12.0),
    ]


def test_column_profile_distinguishes_null_from_empty_and_counts_code_points(run):
    venues = [None, "", " ", "Oval😀", "Oval😀", "oval"]
    stadiums = [{"entry_no": n, "venue": venue} for n, venue in enumerate(venues, -1)]
    profile_df = run("dq_column_profile", raw_stadiums=stadiums)
    assert_same_rows(
        profile_df.filter(
            "table_name = 'raw_stadiums' OR column_name = 'ranking'"
        ).collect(),
        [
            ("raw_points", "ranking", 0, 0, 0, 0, None, None, None),
            ("raw_stadiums", "entry_no", 6, 0, 0, 6, None, -1.0, 4.0),
            ("raw_stadiums", "venue", 6, 1, 1, 4, 5, None, None),
            ("raw_stadiums", "city", 6, 6, 0, 0, None, None, None),
            ("raw_stadiums", "state", 6, 6, 0, 0, None, None, None),
            ("raw_stadiums", "country", 6, 6, 0, 0, None, None, None),
        ],
    )


def test_name_variants_require_same_team_and_edit_distance_at_most_one(run):
    names = ["J. Ren\xe9", "J. Ren\xe9", "j rené", "J Reno", "J Rano", ""]
    deliveries = [
        make_ball(n, striker=name, bowler="J Rena") for n, name in enumerate(names)
    ]
    assert collect_sorted_rows(
        run("player_name_variants", raw_deliveries=deliveries)
    ) == [
        ("Otters", "J Rano", "J Reno", 1, 1, 1),
        ("Otters", "J Reno", "J. Ren\xe9", 1, 1, 2),
        ("Otters", "J Reno", "j rené", 1, 1, 1),
        ("Otters", "J. Ren\xe9", "j rené", 0, 2, 1),
    ]


def test_backfill_rebuilds_both_partitions_when_delivery_month_changes(run):
    deliveries = [
        make_ball(1, runs_off_bat=4),
        make_ball(1, runs_off_bat=6, start_date="2022-12-01", received_at=NEW_YEAR),
        make_ball(2, runs_off_bat=1, start_date="2022-02-30"),
        make_ball(3, runs_off_bat=None, start_date="2022-12-31", striker="Birch"),
        make_ball(4, runs_off_bat=2, start_date="2023-01-01", striker=None),
    ]
    assert collect_sorted_rows(
        run("monthly_batting_backfill", raw_deliveries=deliveries)
    ) == [
        ("2022-11", True, 4, 0, 0, 0),
        ("2022-12", True, 0, 2, 2, 6),
        ("2023-01", False, 0, 0, 0, 0),
        ("unknown", False, 1, 1, 1, 1),
    ]


def test_csv_round_trip_preserves_values_but_converts_empty_strings_to_null(run):
    venue = ' The "Mill", Millford\\ '
    deliveries = [
        make_ball(2**63 - 1, venue=venue, striker="striker", bowler="", wides=1.0)
    ] * 2
    round_trip_df = run("delivery_csv_handoff", raw_deliveries=deliveries)
    columns = ("delivery_id", "venue", "striker", "bowler", "wides", "byes")
    assert (
        collect_sorted_rows(round_trip_df, *columns)
        == [(2**63 - 1, venue, "striker", None, 1.0, None)] * 2
    )


def test_scan_matches_csv_maps_columns_by_header_name(run):
    matches_df = run("scan_matches_csv", upload_files=MATCH_UPLOADS)
    columns = ("line_no", "venue", "match_number", "winner_runs", "winner", "team1")
    assert collect_sorted_rows(matches_df, *columns) == [
        (2, 'The "Mill", Millford', 2**32, None, "", None),
        (7, " Park ", None, -3, "Otters", None),
    ]


def test_csv_audit_includes_superseded_files(run):
    audit_df = run("upload_csv_audit", upload_files=MATCH_UPLOADS)
    count_exprs = ("size(missing_columns)", "accepted_lines", "rejected_lines")
    assert collect_sorted_rows(
        audit_df.selectExpr("file_id", "superseded", "extra_columns", *count_exprs)
    ) == [
        (1, True, [], 18, 0, 1),
        (2, False, ["notes"], 14, 2, 3),
    ]


def test_rejected_lines_include_line_number_and_reason(run):
    assert collect_sorted_rows(
        run("upload_rejected_lines", upload_files=MATCH_UPLOADS)
    ) == [
        (1, "raw/matches.csv", 4, "too_few_fields", "Short,1"),
        (1, "raw/matches.csv", 5, "too_many_fields", "Long,1,2,3,4,5"),
        (1, "raw/matches.csv", 6, "broken_quotes", '"Open,1,2,3,4'),
    ]
