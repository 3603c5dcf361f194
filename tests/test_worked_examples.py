"""Test report jobs on small synthetic delivery and match datasets against hand-calculated results."""

from datetime import date, timedelta

import pytest

from starmart.catalog import JOBS
from tests.support.results import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    NOON,
    make_ball,
    make_match_line,
    make_upload_file,
    write_tables,
)

NEXT_DAY = NOON + timedelta(days=1)
SECOND_INNINGS = {"innings": 2, "batting_team": "Herons", "bowling_team": "Otters"}
SECOND_INNINGS_OPENERS = SECOND_INNINGS | {"striker": "Cedar", "non_striker": "Dogwood"}
SECOND_INNINGS_SIX = SECOND_INNINGS | {
    "ball": 1.2,
    "striker": "Dogwood",
    "bowler": "Birch",
    "runs_off_bat": 6,
}


def out(wicket_type, player_name):
    return {"wicket_type": wicket_type, "player_dismissed": player_name}


RETIRED_HURT = out("retired hurt", "Fir")

# Delivery 1 is corrected from six runs to four, delivery 3 is duplicated, and a correction nulls 12's match_id.
DELIVERY_ROWS = [
    make_ball(1, runs_off_bat=6),
    make_ball(1, runs_off_bat=4, received_at=NEXT_DAY),
    make_ball(2, ball=0.2, extras=1, wides=1.0),
    *[make_ball(3, ball=0.3, runs_off_bat=1)] * 2,
    make_ball(
        4, ball=0.4, striker="Birch", non_striker="Ash", **out("bowled", "Birch")
    ),
    make_ball(
        5,
        ball=1.1,
        non_striker="Elm",
        bowler="Dogwood",
        runs_off_bat=6,
        extras=1,
        noballs=1.0,
    ),
    make_ball(6, ball=1.2, non_striker="Elm", bowler="Dogwood", extras=2, byes=2.0),
    make_ball(
        7, ball=2.1, non_striker="Elm", runs_off_bat=None, **out("run out", "Elm")
    ),
    make_ball(
        8, ball=5.1, striker="Fir", non_striker="Ash", runs_off_bat=2, **RETIRED_HURT
    ),
    make_ball(9, bowler="Ash", runs_off_bat=4, **SECOND_INNINGS_OPENERS),
    make_ball(
        10, ball=0.2, bowler="Ash", extras=1, wides=1.0, **SECOND_INNINGS_OPENERS
    ),
    make_ball(
        11, ball=1.1, bowler="Birch", **SECOND_INNINGS_OPENERS, **out("caught", "Cedar")
    ),
    make_ball(12, **SECOND_INNINGS_SIX),
    make_ball(12, match_id=None, received_at=NEXT_DAY, **SECOND_INNINGS_SIX),
]
MATCH_ROWS = [
    make_match_line(1, winner="Herons", player_of_match="Ash"),
    make_match_line(3, match_number=1, player_of_match="Birch"),
    make_match_line(2, team2="herons ", venue=None, player_of_match="Absent"),
]
POINTS_ROWS = [{"line_no": 1, "team": "Otters"}, {"line_no": 2, "team": "Herons"}]

EXPECTED_SINGLE_MATCH_ROWS = {
    "innings_totals": [
        (1, 1, "Otters", 17, 4, 2, 2, 6, "1.0", 17.0),
        (1, 2, "Herons", 5, 1, 1, 1, 2, "0.2", 15.0),
    ],
    "batting_scorecard": [
        (1, 1, "Ash", 1, 11, 5, 1, 1, "not out", None),
        (1, 1, "Birch", 2, 0, 1, 0, 0, "bowled", "Cedar"),
        (1, 1, "Elm", 3, 0, 0, 0, 0, "run out", None),
        (1, 1, "Fir", 4, 2, 1, 0, 0, "retired hurt", None),
        (1, 2, "Cedar", 1, 4, 2, 1, 0, "caught", "Birch"),
        (1, 2, "Dogwood", 2, 0, 0, 0, 0, "not out", None),
    ],
    "bowling_spells": [
        (1, 1, "Cedar", 1, 0, 2, 4, 6.0, 0, 1),
        (1, 1, "Cedar", 2, 5, 5, 1, 2.0, 0, 0),
        (1, 1, "Dogwood", 1, 1, 1, 1, 7.0, 0, 0),
        (1, 2, "Ash", 1, 0, 0, 1, 5.0, 0, 0),
        (1, 2, "Birch", 1, 1, 1, 1, 0.0, 0, 1),
    ],
    "partnerships": [
        (1, 1, 1, "Ash", "Birch", 4, 6, 6, "bowled"),
        (1, 1, 2, "Ash", "Elm", 3, 9, 15, "run out"),
        (1, 1, 3, "Fir", "Ash", 1, 2, 17, "retired hurt"),
        (1, 2, 1, "Cedar", "Dogwood", 3, 5, 5, "caught"),
    ],
    "over_progression": [
        (1, 1, 0, 6, 1, 6, 1, 6, None),
        (1, 1, 1, 9, 0, 15, 1, 15, None),
        (1, 1, 2, 0, 1, 15, 2, 15, None),
        (1, 1, 5, 2, 0, 17, 2, 11, None),
        (1, 2, 0, 5, 0, 5, 0, 5, -1),
        (1, 2, 1, 0, 1, 5, 1, 5, -10),
    ],
    "chase_state": [
        (9, 1, 18, 14, 299, 10, 84 / 299),
        (10, 1, 18, 13, 299, 10, 78 / 299),
        (11, 1, 18, 13, 298, 9, 78 / 298),
    ],
    "remaining_runs_table": [
        (0, 0, 1, 17.0, None),
        (1, 1, 1, 11.0, None),
        (2, 1, 1, 2.0, None),
        (5, 2, 1, 2.0, None),
    ],
    "incomplete_overs": [
        (1, 1, 0, "short", 4, 3),
        (1, 1, 1, "short", 2, 1),
        (1, 1, 2, "short", 1, 1),
        (1, 1, 3, "absent", 0, 0),
        (1, 1, 4, "absent", 0, 0),
        (1, 2, 0, "short", 2, 1),
    ],
    "player_careers": [
        ("Ash", 1, 18, 8, 225.0, 18, 0, 0, 0, 12.0, "0/4"),
        ("Birch", 1, 0, 1, 0.0, 0, 0, 0, 1, 18.0, "1/6"),
        ("Cedar", 1, 4, 3, 400 / 3, 4, 0, 0, 1, 10.5, "1/14"),
        ("Dogwood", 1, 6, 1, 600.0, 6, 0, 0, 0, 18.0, "0/6"),
        ("Fir", 1, 2, 1, 200.0, 2, 0, 0, 0, None, None),
    ],
    "batter_bowler_matchups": [
        ("Ash", "Cedar", 6, 1, 12, 2, 0, 200.0, 300.0),
        ("Ash", "Dogwood", 2, 1, 6, 1, 0, 300.0, 200.0),
        ("Birch", "Cedar", 1, 1, 0, 0, 1, 0.0, None),
        ("Cedar", "Ash", 2, 1, 4, 1, 0, 200.0, 0.0),
        ("Cedar", "Birch", 1, 1, 0, 0, 1, 0.0, 200.0),
        ("Dogwood", "Birch", 2, 1, 12, 2, 0, 600.0, None),
        ("Fir", "Cedar", 1, 1, 2, 0, 0, 200.0, None),
    ],
    "team_phase_profile": [
        ("Herons", "batting", "powerplay", 5, 17, 1, 1, 20.4, 16.4),
        ("Herons", "bowling", "powerplay", 10, 24, 2, 2, 14.4, 16.4),
        ("Otters", "batting", "powerplay", 10, 24, 2, 2, 14.4, 16.4),
        ("Otters", "bowling", "powerplay", 5, 17, 1, 1, 20.4, 16.4),
    ],
    "dismissal_breakdown": [
        ("2022/23", "Herons", 1, 1, 0, 0, 0, 0, 0, "Birch"),
        ("2022/23", "Otters", 2, 0, 1, 0, 0, 1, 0, "Cedar"),
    ],
    "team_best_eleven": [
        ("2022/23", "Herons", "Cedar", "bowler", 1, 4, 1),
        ("2022/23", "Herons", "Dogwood", "bowler", 2, 12, 0),
        ("2022/23", "Otters", "Ash", "bowler", 2, 18, 0),
        ("2022/23", "Otters", "Birch", "bowler", 1, 0, 1),
        ("2022/23", "Otters", "Fir", "batter", 1, 2, 0),
    ],
    "award_performance": [
        (1, "Birch", 0, 5, 1, 1, True),
        (2, "Absent", *[None] * 4, False),
    ],
    "result_reconciliation": [
        (1, 17, 5, "Otters", "Otters", "agrees"),
        (2, None, None, None, "Otters", "no_balls"),
    ],
    "lookup_miss_report": [
        ("team", "herons ", 1, 0, "Herons"),
        ("venue", "Mill Oval", 2, 15, None),
    ],
    "feed_corrections": [("2022/23", "Mill Oval", 3, 3, 2, 1, 0, 1, 0, -2, 1)],
}


@pytest.fixture(scope="module")
def one_match(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("one_match")
    return write_tables(
        data_dir,
        raw_deliveries=DELIVERY_ROWS,
        raw_matches=MATCH_ROWS,
        raw_points=POINTS_ROWS,
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_numbered_deliveries(*row_overrides):
    return [make_ball(n, **overrides) for n, overrides in enumerate(row_overrides, 1)]


@pytest.mark.parametrize("name", EXPECTED_SINGLE_MATCH_ROWS)
@pytest.mark.side_by_side
def test_single_match_reports_return_expected_rows(spark, one_match, name):
    assert_same_rows(
        JOBS[name](spark, one_match).collect(), EXPECTED_SINGLE_MATCH_ROWS[name]
    )


def test_dq_key_rules_reports_violations(spark, one_match):
    results_df = JOBS["dq_key_rules"](spark, one_match)
    assert results_df.count() == 14
    assert collect_sorted_rows(
        results_df.filter("NOT passed OR violations > 0").drop("passed")
    ) == [
        ("raw_deliveries", "delivery_id", "unique", 3),
        ("raw_deliveries", "match_id", "not_null", 1),
        ("raw_matches", "match_number", "unique", 1),
        ("raw_matches", "team2", "foreign_key", 1),
        ("raw_matches", "venue", "foreign_key", 2),
    ]


def test_player_careers_score_thresholds_and_best_bowling_tiebreak(run):
    innings = [
        {"match_id": n, "runs_off_bat": runs}
        for n, runs in enumerate([49, 50, 99, 100])
    ]
    wickets = [{"match_id": n, "wicket_type": "lbw"} for n in (0, 1, 1, 2, 2)]
    careers_df = run(
        "player_careers", raw_deliveries=make_numbered_deliveries(*innings, *wickets)
    )
    assert collect_sorted_rows(
        careers_df, "player_name", "high_score", "fifties", "hundreds", "best_bowling"
    ) == [
        ("Ash", 100, 2, 1, None),
        ("Cedar", None, 0, 0, "2/50"),
    ]


def test_maiden_requires_six_legal_deliveries_and_allows_byes(run):
    deliveries = (
        [{"ball": 0.1}] * 5
        + [{"ball": 0.6, "extras": 4, "byes": 4.0}]
        + [{"ball": 2.1}] * 7
    )
    deliveries += [{"ball": 4.1}] * 6 + [
        {"ball": 4.7, "extras": 1, "wides": 1.0},
        {"ball": 50.0},
    ]
    assert collect_sorted_rows(
        run("bowling_spells", raw_deliveries=make_numbered_deliveries(*deliveries))
    ) == [(1, 1, "Cedar", 1, 0, 4, 19, 1.0, 1, 0)]


def test_hat_trick_spans_overs_but_resets_on_wide(run):
    deliveries = [
        out("lbw", "A"),
        out("bowled", "B"),
        {"bowler": "Other"},
        out("caught", None),
    ]
    deliveries += [
        out("stumped", "D"),
        {"wides": 1.0},
        out("lbw", "E"),
        out("lbw", "F"),
    ]
    hat_tricks_df = run(
        "hat_tricks",
        raw_deliveries=make_numbered_deliveries(*deliveries, out("run out", "G")),
    )
    assert collect_sorted_rows(hat_tricks_df) == [
        (1, 5, 1, 1, "Cedar", 4, ["A", "B", "", "D"])
    ]


def test_standings_rank_ties_equally_and_use_full_overs_when_all_out(run):
    deliveries = [{"runs_off_bat": 5, "wicket_type": "run out"}] * 10 + [
        SECOND_INNINGS | {"extras": 2}
    ] * 6
    matches = [
        make_match_line(1),
        make_match_line(2, team1="Gulls", winner="Gulls"),
        make_match_line(3, team1="Gulls", team2="Otters", winner=""),
        make_match_line(4, match_type="Final"),
        make_match_line(5, team2="Otters"),
    ]
    no_result = {"match_id": 3, "runs_off_bat": 6}
    df = run(
        "season_standings",
        raw_deliveries=make_numbered_deliveries(*deliveries, no_result),
        raw_matches=matches,
    )
    assert collect_sorted_rows(df.drop("season").fillna(99.0)) == [
        ("Gulls", 1, 0, 1, 3, 99.0, 1),
        ("Herons", 0, 2, 0, 0, 11.0, 3),
        ("Otters", 1, 0, 1, 3, -11.0, 1),
    ]


def test_result_reconciliation_classifies_mismatches(run):
    first_innings = [{"match_id": n, "runs_off_bat": 2} for n in (1, 2, 3, 4)]
    second_innings = [
        SECOND_INNINGS | {"match_id": n, "extras": runs}
        for n, runs in ((1, 3), (2, 2), (3, 1))
    ]
    matches = [make_match_line(1), make_match_line(2), make_match_line(3, winner="")]
    deliveries = make_numbered_deliveries(*first_innings, *second_innings)
    assert collect_sorted_rows(
        run("result_reconciliation", raw_deliveries=deliveries, raw_matches=matches)
    ) == [
        (1, 2, 3, "Herons", "Otters", "differs"),
        (2, 2, 2, None, "Otters", "undecided"),
        (3, 2, 1, "Otters", None, "no_result"),
        (4, 2, None, None, None, "no_match_line"),
    ]


def test_points_reconciliation_validates_results_and_net_run_rate(run):
    totals = {
        "runs_for": "93/15.3",
        "runs_against": "50/10.0",
        "matches_played": 1,
        "won": 1,
    }
    points = [
        totals | {"line_no": 1, "team": "Otters", "net_run_rate": 1.0005},
        totals | {"line_no": 2, "team": "Herons", "net_run_rate": 1.0007},
        totals | {"line_no": 3, "runs_for": "93/15.6", "runs_against": "5/0.0"},
    ]
    matches = [make_match_line(1, season="2023/24"), make_match_line(2)]
    assert_same_rows(
        run("points_reconciliation", raw_points=points, raw_matches=matches).collect(),
        [
            (1, "Otters", 1, 1, True, 6.0, 5.0, True),
            (2, "Herons", 1, 0, False, 6.0, 5.0, False),
            (3, None, 0, 0, False, None, None, None),
        ],
    )


def test_leaderboard_includes_ties_for_tenth_place(run):
    scores = [20, 20, *range(19, 12, -1), 9, 9, 8]
    deliveries = make_numbered_deliveries(
        *({"striker": f"P{n}", "runs_off_bat": runs} for n, runs in enumerate(scores))
    )
    ranks = collect_sorted_rows(
        run("season_leaderboards", raw_deliveries=deliveries), "board", "place"
    )
    assert ranks == [("runs", rank) for rank in (1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10)]


def test_milestone_uses_first_delivery_reaching_threshold_in_date_order(run):
    deliveries = [{"runs_off_bat": 44}, {"runs_off_bat": 5}, {"runs_off_bat": 6}]
    deliveries += [{"runs_off_bat": 5, "start_date": "2022-10-01"}] * 49 + [
        {"start_date": "TBC"}
    ]
    assert collect_sorted_rows(
        run("run_milestones", raw_deliveries=make_numbered_deliveries(*deliveries))
    ) == [("player", "Ash", 250, 2, date(2022, 11, 5), 51)]


def test_team_history_adds_row_when_player_rejoins_team(run):
    appearances = [
        (1, "Otters"),
        (2, "Otters"),
        (3, "Otters"),
        (3, "Gulls"),
        (4, "Otters"),
    ]
    deliveries = [
        {"start_date": f"2022-11-0{day}", "batting_team": team}
        for day, team in appearances
    ]
    history_df = run(
        "player_team_history", raw_deliveries=make_numbered_deliveries(*deliveries)
    )
    assert collect_sorted_rows(history_df.filter("player_name = 'Ash'")) == [
        ("Ash", 1, "Otters", date(2022, 11, 1), date(2022, 11, 3), False, 2),
        ("Ash", 2, "Gulls", date(2022, 11, 3), date(2022, 11, 4), False, 1),
        ("Ash", 3, "Otters", date(2022, 11, 4), None, True, 1),
    ]


def test_upload_is_ready_at_first_arrival_of_last_required_file(run):
    filenames = ["deliveries.csv", "matches.csv", "points_table.csv", "stadiums.json"]
    files = [make_upload_file(n, f"raw/{name}") for n, name in enumerate(filenames)]
    files += [make_upload_file(5, "raw/matches.csv") | {"arrived_at": NEXT_DAY}]
    files += [
        make_upload_file(n, f"raw/{name}", upload_id=2)
        for n, name in enumerate(filenames[1:], 10)
    ]
    files += [make_upload_file(20, "raw/Deliveries.csv", upload_id=2)]
    assert collect_sorted_rows(run("upload_readiness", upload_files=files)) == [
        (1, True, [], NOON, 1, 0),
        (2, False, ["raw/deliveries.csv"], None, 0, 1),
    ]


def test_feed_corrections_excludes_duplicates_from_latency_and_counts_reverts(run):
    def make_delivery_version(delivery_id, day_offset, runs):
        return make_ball(
            delivery_id,
            runs_off_bat=runs,
            received_at=NOON + timedelta(days=day_offset),
        )

    deliveries = [
        make_delivery_version(1, 0, 0),
        make_delivery_version(1, 1, 4),
        make_delivery_version(1, 100, 4),
    ]
    deliveries += [
        make_delivery_version(2, 0, 1),
        make_delivery_version(2, 1, 2),
        make_delivery_version(2, 2, 1),
    ]
    assert collect_sorted_rows(run("feed_corrections", raw_deliveries=deliveries)) == [
        ("2022/23", "Mill Oval", 2, 4, 2, 0, 0, 2, 0, 4, 2)
    ]
