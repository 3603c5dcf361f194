"""Tests comparing simulated qualification odds with exact probabilities for small synthetic leagues."""

import math
from collections import Counter
from itertools import combinations, product

import pytest

from starmart.ratings.qualification import qualification_odds
from tests.support.results import collect_sorted_rows
from tests.support.tables import make_match_line, write_tables

TEAMS = ["Otters", "Herons", "Gulls", "Terns", "Wrens"]
MATCHES = [*combinations(TEAMS, 2), ("Otters", "Herons"), ("Wrens", "Kites")]
RATINGS = dict.fromkeys([*TEAMS, "Kites"], 1500.0) | {
    "Otters": 1532.0,
    "Herons": 1468.0,
}


def brute_force_outcomes():
    expected_points = Counter()
    first_probs = Counter()
    top_four_probs = Counter()
    for results in product(*[(match, match[::-1]) for match in MATCHES]):
        probability = math.prod(
            1 / (1 + 10 ** ((RATINGS[b] - RATINGS[a]) / 400)) for a, b in results
        )
        wins = Counter(winner for winner, _ in results)
        for team in RATINGS:
            teams_ahead = sum(wins[other] > wins[team] for other in RATINGS)
            teams_tied = sum(wins[other] == wins[team] for other in RATINGS)
            expected_points[team] += probability * 2 * wins[team]
            for top_n, probs in ((1, first_probs), (4, top_four_probs)):
                probs[team] += (
                    probability
                    * min(max(top_n - teams_ahead, 0), teams_tied)
                    / teams_tied
                )
    return expected_points, first_probs, top_four_probs


def test_odds_approximate_exact_probabilities_and_are_deterministic(spark, tmp_path):
    lines = [("North", *match, f"2024-11-{10 + n}") for n, match in enumerate(MATCHES)]
    lines += [
        lines[0],
        (None, "Otters", "Gulls", None),
        ("North", "Gulls", "Gulls", None),
    ]
    lines += [("North", "", "Gulls", None), *[("South", "Otters", "Swifts", None)] * 2]
    columns = ("line_no", "league", "team", "opponent", "fixture_date")
    schedule = [
        dict(zip(columns, (n, *line), strict=True)) for n, line in enumerate(lines)
    ]
    data_dir = write_tables(
        tmp_path, raw_fixtures=schedule, raw_matches=[make_match_line(1)]
    )

    odds_df = qualification_odds(spark, data_dir)

    expected_points, first_probs, top_four_probs = brute_force_outcomes()
    north_rows = odds_df.filter("league = 'North'").collect()
    assert {row.team: row.rating for row in north_rows} == RATINGS
    for row in north_rows:
        assert row.fixtures == sum(row.team in match for match in MATCHES)
        assert row.expected_points == pytest.approx(expected_points[row.team])
        assert row[-2:] == pytest.approx(
            (first_probs[row.team], top_four_probs[row.team]), abs=0.02
        )
    south_rows = collect_sorted_rows(
        odds_df.filter("league = 'South'"), "fixtures", "top_four_chance"
    )
    assert south_rows == [(1, 1.0)] * 2
    rerun_df = qualification_odds(spark, data_dir)
    assert collect_sorted_rows(rerun_df.drop("expected_points")) == collect_sorted_rows(
        odds_df.drop("expected_points")
    )


@pytest.mark.side_by_side
def test_probabilities_sum_to_available_places_per_league(spark, any_dir):
    by_league = qualification_odds(spark, any_dir).groupBy("league")
    totals_df = by_league.agg(
        {"first_chance": "sum", "top_four_chance": "sum", "team": "count"}
    )
    for row in totals_df.collect():
        assert row["sum(first_chance)"] == pytest.approx(1)
        assert row["sum(top_four_chance)"] == pytest.approx(min(4, row["count(team)"]))


@pytest.mark.parametrize("draws", [3, 1_013])
def test_counts_each_simulated_season_once_without_window_functions(
    spark, tmp_path, capsys, draws
):
    schedule = [
        {"line_no": n, "league": "North", "team": team, "opponent": opponent}
        for n, (team, opponent) in enumerate(MATCHES)
    ]
    odds_df = qualification_odds(
        spark, write_tables(tmp_path, raw_fixtures=schedule), draws
    )
    teams = odds_df.collect()
    assert sum(team.first_chance for team in teams) == pytest.approx(1)
    assert sum(team.top_four_chance for team in teams) == pytest.approx(4)
    odds_df.explain()
    assert "Window" not in capsys.readouterr().out
