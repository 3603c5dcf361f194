"""Business rules of the six star schema tables, on inputs small enough to verify by hand."""

from starmart.plans import facts, jobs
from starmart.sources import feed
from tests.support.results import assert_matches_sql_definition, collect_sorted_rows
from tests.support.tables import make_ball, make_match_line, write_tables


def make_stadium(entry_no, venue, state):
    return {"entry_no": entry_no, "venue": venue, "state": state}


def test_venue_ids_increment_per_state_code_in_entry_order(spark, tmp_path):
    states = [
        "Upper Dale",
        "udder",
        " upper\tdale ",
        "Q",
        "",
        None,
        "Isles of Gull",
        "ßay",
    ]
    stadiums = [
        make_stadium(10 * n, f"Ground {n}", state) for n, state in enumerate(states)
    ]
    venues_df = jobs.venue_dim(
        spark, write_tables(tmp_path, raw_stadiums=stadiums[::-1])
    )
    ids = [
        venue_id for _, venue_id in collect_sorted_rows(venues_df, "venue", "venue_id")
    ]
    assert ids == ["UD01", "UD02", "UD03", "Q01", "01", "UN01", "IOG01", "SS01"]
    assert set(collect_sorted_rows(venues_df, "city", "country")) == {("", "India")}


def test_venue_counter_grows_past_two_digits(spark, tmp_path):
    stadiums = [make_stadium(n, f"Ground {n}", "Upper Dale") for n in range(1, 102)]
    venues_df = jobs.venue_dim(spark, write_tables(tmp_path, raw_stadiums=stadiums))
    assert ("Ground 101", "UD101") in collect_sorted_rows(
        venues_df, "venue", "venue_id"
    )


def test_venue_dim_falls_back_to_matches_without_stadium_list(spark, tmp_path, messy):
    data_dir = write_tables(tmp_path, **(messy | {"raw_stadiums": []}))
    venues_df = jobs.venue_dim(spark, data_dir)
    assert collect_sorted_rows(venues_df, "venue_id", "state")[0] == ("UN01", "Unknown")
    assert_matches_sql_definition(venues_df, "venue_dim", data_dir)
    assert_matches_sql_definition(
        jobs.match_dim(spark, data_dir), "match_dim", data_dir
    )


def test_points_dim_downcasts_fills_defaults_and_keys_by_season(spark, tmp_path):
    standings = [
        {"line_no": 1, "ranking": 4, "won": 2**31},
        {"line_no": 2, "tie": 1, "won": 3},
    ]
    points_df = jobs.points_dim(
        spark, write_tables(tmp_path, raw_points=standings), season="2030/31"
    )
    assert collect_sorted_rows(
        points_df, "season_id", "won", "tie", "net_run_rate"
    ) == [
        (None, 3, 1, 0.0),
        ("S2030-4", None, 0, 0.0),
    ]


def test_duplicate_team_fans_out_matches_but_not_deliveries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_points=[{"line_no": n, "team": "Otters", "ranking": 9 - n} for n in (1, 2)],
        raw_matches=[
            make_match_line(1),
            make_match_line(2, team1="Gulls", venue="Nowhere"),
        ],
        raw_stadiums=[
            make_stadium(1, "Mill Oval", "Ayr"),
            make_stadium(2, "Mill Oval", "Bute"),
        ],
        raw_deliveries=[
            make_ball(n, match_id=match_id)
            for n, match_id in enumerate([1, 2, 3, None])
        ],
    )
    assert collect_sorted_rows(
        jobs.match_dim(spark, data_dir), "match_id", "venue_id"
    ) == [
        ("S2023-0-M2", "UNK01"),
        ("S2023-7-M1", "BU01"),
        ("S2023-8-M1", "BU01"),
    ]
    keys = collect_sorted_rows(jobs.delivery_detail(spark, data_dir), "match_id")
    assert keys == [(None,), ("S2023-0-M2",), ("S2023-7-M1",), ("Unknown-3",)]


def test_player_ids_follow_code_point_order(spark, tmp_path):
    balls = [
        make_ball(1, striker="Ab", non_striker="AZ", bowler=""),
        make_ball(2, striker=None, non_striker="Zed", bowler="Ab", batting_team=None),
    ]
    assert collect_sorted_rows(
        jobs.players_dim(spark, write_tables(tmp_path, raw_deliveries=balls))
    ) == [
        ("", "Herons", 1),
        ("AZ", "Otters", 2),
        ("Ab", "Herons", 3),
        ("Zed", None, 4),
    ]


def test_fact_counts_wides_as_balls_and_excludes_run_outs_from_wickets(spark, tmp_path):
    balls = [
        make_ball(1, runs_off_bat=4),
        make_ball(2, extras=1, wides=1.0),
        make_ball(3, runs_off_bat=6, wicket_type="run out"),
        make_ball(4, striker="Dogwood", bowler="Ash", wicket_type="lbw"),
    ]
    fact_df = jobs.player_stats(spark, write_tables(tmp_path, raw_deliveries=balls))
    assert collect_sorted_rows(fact_df.drop("match_id")) == [
        (1, "All-rounder", 10, 3, 1, 1, 1, 0, 0, 1, 333.33, 0.0),
        (3, "Bowler", 0, 0, 0, 0, 3, 1, 10, 0, 0.0, 20.0),
        (4, "Batsman", 0, 1, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    ]


def test_fact_keeps_batting_and_bowling_rows_separate_for_null_keys(spark, tmp_path):
    balls = [
        make_ball(1, match_id=None, bowler="Ash", runs_off_bat=2),
        make_ball(2, striker=None, bowler=None, runs_off_bat=1),
    ]
    fact_df = jobs.player_stats(spark, write_tables(tmp_path, raw_deliveries=balls))
    assert collect_sorted_rows(
        fact_df, "match_id", "player_id", "role", "runs_scored", "balls_faced"
    ) == [
        (None, 1, "Batsman", 2, 0),
        (None, 1, "Bowler", 0, 0),
        ("Unknown-1", None, "Batsman", 1, 1),
        ("Unknown-1", None, "Bowler", 0, 0),
    ]


def test_dismissals_credited_to_bowler_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_deliveries=[make_ball(1, wicket_type="run out")]
    )
    stats_df = facts.aggregate_player_match_stats(
        feed.deliveries(spark, data_dir), dismissals=["run out"]
    )
    assert collect_sorted_rows(stats_df, "player_name", "wickets") == [
        ("Ash", 0),
        ("Cedar", 1),
    ]
