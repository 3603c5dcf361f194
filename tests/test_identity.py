"""Tests for player identity resolution across name variants. All names are fictional."""

from random import Random

import pyarrow.parquet as pq
import pytest

from starmart.analytics.careers import resolved_player_careers
from starmart.quality.identity import player_identity_resolution
from tests.support.brute_force import group_by_label
from tests.support.results import collect_sorted_rows
from tests.support.tables import make_ball, write_tables

EARLY = "2021/22"
MIDDLE = "2022/23"
LATE = "2023/24"

# Ground truth: each player's (team, name variant, season, matches) records.
# The match ID doubles as the day of the month.
PLAYERS = {
    "varied": [
        ("Otters", "RJ Pélaud", EARLY, [1, 2, 3]),
        ("Otters", "r.j.  pélaud ", EARLY, [4]),
        ("Otters", "RJ Pélaut", EARLY, [5]),
    ],
    "moves and returns": [
        ("Otters", "K Marlow", EARLY, [1]),
        ("Gulls", "K MARLOW", MIDDLE, [20]),
        ("Otters", "K Marlow", LATE, [30]),
    ],
    "namesake who stays": [
        ("Otters", "T Quill", EARLY, [1]),
        ("Otters", "T Quill", MIDDLE, [21]),
    ],
    "namesake who moves": [
        ("Gulls", "T Quill", EARLY, [6]),
        ("Terns", "T Quill", MIDDLE, [22]),
    ],
    "team mate": [("Otters", "P Hallam", EARLY, [1])],
    "team mate in the same match": [("Otters", "P Hallan", EARLY, [1])],
    "sibling": [("Otters", "AB Stroud", EARLY, [1])],
    "sibling with another initial": [("Otters", "AC Stroud", EARLY, [2])],
    "regular": [("Otters", "W Denton", EARLY, [1, 2, 3])],
    "other regular": [("Otters", "W Benton", EARLY, [4, 5, 7])],
    "one of two who left": [("Otters", "S Vane", EARLY, [1])],
    "other of two who left": [("Gulls", "S Vane", EARLY, [6])],
    "either of them": [("Terns", "S Vane", LATE, [31])],
    "short name": [
        ("Otters", "K Shah", EARLY, range(1, 13)),
        ("Otters", "K Shaj", EARLY, [13]),
    ],
    "slip in the first name": [
        ("Otters", "Rohan Marlow", EARLY, range(1, 13)),
        ("Otters", "Rohen Marlow", EARLY, [13]),
    ],
    "sibling who is as near to that slip": [
        ("Otters", "Roben Marlow", EARLY, range(1, 9))
    ],
    "moves within a season": [
        ("Otters", "L Tarn", EARLY, [1, 2, 3]),
        ("Gulls", "L Tarn", EARLY, [14, 15]),
        ("Gulls", "L Tarn", MIDDLE, [20]),
    ],
    "plays on": [("Otters", "M Voss", EARLY, [1, 13])],
    "namesake in between": [("Gulls", "M Voss", EARLY, [6])],
}


@pytest.fixture(scope="module")
def squads_dir(tmp_path_factory):
    innings = [
        {"batting_team": team, "striker": name, "season": season, "match_id": match}
        | {"start_date": f"{season[:4]}-12-{match:02d}"}
        for records in PLAYERS.values()
        for team, name, season, matches in records
        for match in matches
    ]
    defaults = {"non_striker": None, "bowler": None, "runs_off_bat": 4}
    balls = [
        make_ball(n, **defaults, **overrides) for n, overrides in enumerate(innings)
    ]
    return write_tables(tmp_path_factory.mktemp("squads"), raw_deliveries=balls)


def group_by_player_id(identities_df):
    rows = collect_sorted_rows(identities_df, "team", "player_name", "player_id")
    return group_by_label(((team, name), player_id) for team, name, player_id in rows)


def test_merges_typos_and_transfers_but_not_namesakes(spark, squads_dir):
    expected = {
        frozenset(record[:2] for record in records) for records in PLAYERS.values()
    }
    assert group_by_player_id(player_identity_resolution(spark, squads_dir)) == expected


def test_careers_aggregate_runs_per_resolved_player(spark, squads_dir):
    careers = collect_sorted_rows(
        resolved_player_careers(spark, squads_dir), "canonical_name", "runs"
    )
    innings_counts = [
        sum(len(record[3]) for record in records) for records in PLAYERS.values()
    ]
    assert sorted(runs for _, runs in careers) == sorted(
        4 * count for count in innings_counts
    )
    assert ("RJ Pélaud", 20) in careers


def test_ball_with_missing_team_is_attributed_or_reported_as_unresolved(
    spark, tmp_path
):
    appearances = [
        ("Ash", "Otters"),
        ("Ash", None),
        ("Yew", "Otters"),
        ("Yew", "Gulls"),
        ("Yew", ""),
    ]
    balls = [
        make_ball(
            n,
            striker=name,
            batting_team=team,
            non_striker=None,
            bowler=None,
            runs_off_bat=n,
        )
        for n, (name, team) in enumerate(appearances, 1)
    ]
    careers_df = resolved_player_careers(
        spark, write_tables(tmp_path, raw_deliveries=balls)
    )
    assert collect_sorted_rows(careers_df, "player_id", "canonical_name", "runs") == [
        (None, "Yew", 5),
        (1, "Ash", 3),
        (2, "Yew", 4),
        (3, "Yew", 3),
    ]


@pytest.mark.parametrize("any_dir", ["messy_dir", "empty_dir"], indirect=True)
@pytest.mark.side_by_side
def test_each_name_variant_gets_one_id_and_ids_are_contiguous(spark, any_dir):
    team_col_by_role = {
        "striker": "batting_team",
        "non_striker": "batting_team",
        "bowler": "bowling_team",
    }
    balls = pq.read_table(f"{any_dir}/raw_deliveries.parquet").to_pylist()
    team_name_pairs = {
        (row[team_col], row[role])
        for row in balls
        for role, team_col in team_col_by_role.items()
    }
    identities_df = player_identity_resolution(spark, any_dir)
    assert collect_sorted_rows(identities_df, "team", "player_name") == sorted(
        filter(all, team_name_pairs)
    )
    ids = {
        player_id for (player_id,) in collect_sorted_rows(identities_df, "player_id")
    }
    assert ids == set(range(1, len(ids) + 1))


def test_injected_typos_resolve_to_original_players(spark, small_dir, tmp_path):
    balls = pq.read_table(f"{small_dir}/raw_deliveries.parquet").to_pylist()
    innings = {(row["match_id"], row["batting_team"], row["striker"]) for row in balls}
    sampled_innings = Random(0).sample(sorted(filter(all, innings)), 100)
    typos = {
        (match, name): f"{name.strip()[:-1]}q" for match, _, name in sampled_innings
    }
    for row in balls:
        for role in ("striker", "non_striker", "bowler"):
            row[role] = typos.get((row["match_id"], row[role]), row[role])

    identities_df = player_identity_resolution(
        spark, write_tables(tmp_path, raw_deliveries=balls)
    )

    ids = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            identities_df, "team", "player_name", "player_id"
        )
    }
    resolved_flags = [
        ids[team, name] == ids[team, typos[match, name]]
        for match, team, name in sampled_innings
        if (team, name) in ids
    ]
    assert len(resolved_flags) > 80 and sum(resolved_flags) >= 0.98 * len(
        resolved_flags
    )
