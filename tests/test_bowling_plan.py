"""Test that bowling plans are valid, allocate spells at minimum cost and reflect past performance."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise, product
from random import Random

import pytest

from starmart.models.bowling_plan import bowling_plan_advice, plan_overs
from starmart.quality.identity import player_identity_resolution
from tests.support.results import collect_sorted_rows
from tests.support.tables import make_ball, make_match_line, write_tables

COSTS_SCHEMA = "team int, opponent int, bowler int, phase string, runs double, is_part_timer boolean"


def run_planner(spark, team_costs, part_timers=()):
    rows = [
        (team, 0, bowler, phase, float(runs), bowler in part_timers)
        for team, costs in enumerate(team_costs)
        for bowler, phase_costs in enumerate(costs, 1)
        for phase, runs in zip(
            ("powerplay", "middle", "death"), phase_costs, strict=True
        )
    ]
    return plan_overs(spark.createDataFrame(rows, COSTS_SCHEMA))


def assert_valid_plans(plans):
    for overs in plans.values():
        assert len(overs) == 50
        assert max(Counter(filter(None, overs)).values(), default=0) <= 10
        assert all(
            bowler is None or bowler != next_bowler
            for bowler, next_bowler in pairwise(overs)
        )


def collect_plans(advice_df):
    plans = defaultdict(list)
    for team, opponent, _, bowler in collect_sorted_rows(
        advice_df, "team", "opponent", "over_no", "bowler"
    ):
        plans[team, opponent].append(bowler)
    return plans


def brute_force_min_cost(costs):
    @cache
    def min_remaining_cost(block_index, spells):
        if block_index == 5:
            return 0.0
        phase = (0, 1, 1, 1, 2)[block_index]
        available_bowlers = [
            bowler for bowler in range(len(costs)) if spells.count(bowler) < 2
        ]
        totals = [
            5 * (costs[a][phase] + costs[b][phase])
            + min_remaining_cost(block_index + 1, tuple(sorted((*spells, a, b))))
            for a, b in combinations(available_bowlers, 2)
        ]
        return min(totals, default=float("inf"))

    return min_remaining_cost(0, ())


@pytest.mark.parametrize(
    "any_dir", ["large_dir", "messy_dir", "empty_dir"], indirect=True
)
@pytest.mark.side_by_side
def test_plans_satisfy_constraints_for_each_resolved_player(spark, any_dir):
    advice_df = bowling_plan_advice(spark, any_dir)
    plans = collect_plans(advice_df.withColumn("bowler", advice_df.bowler_id))
    assert_valid_plans(plans)
    players = set(
        collect_sorted_rows(
            player_identity_resolution(spark, any_dir), "team", "player_id"
        )
    )
    assert {
        (team, bowler_id)
        for (team, _), overs in plans.items()
        for bowler_id in overs
        if bowler_id
    } <= players


def test_plan_cost_matches_brute_force_minimum(spark):
    rng = Random(0)
    team_costs = [
        [tuple(rng.uniform(2, 9) for _ in range(3)) for _ in range(num_bowlers)]
        for num_bowlers in [5, 6, 7, 8] * 5 + [10]
    ]
    plans_df = run_planner(spark, team_costs)
    assert_valid_plans(collect_plans(plans_df))
    totals = [
        total
        for _, total in collect_sorted_rows(
            plans_df.groupBy("team").sum("expected_net_runs")
        )
    ]
    assert totals == pytest.approx(
        [brute_force_min_cost(costs) for costs in team_costs]
    )


def test_phase_specialist_is_selected_despite_higher_overall_cost(spark):
    overs = collect_plans(run_planner(spark, [[(5, 5, 9)] * 14 + [(9, 9, 2)]]))[0, 0]
    assert overs[40:].count(15) == overs.count(15) == 5


def test_falls_back_to_part_timers_before_leaving_overs_unassigned(spark):
    team_costs = [[(4, 5, 6)] * 3, [(4, 5, 6)] * 4 + [(1, 1, 1), (3, 3, 3)]]
    plans = collect_plans(run_planner(spark, team_costs, part_timers=(5, 6)))
    assert Counter(plans[0, 0]) == {1: 10, 2: 10, 3: 10, None: 20}
    assert Counter(plans[1, 0]) == dict.fromkeys([1, 2, 3, 4, 5], 10)


def test_merges_bowler_name_variants_and_covers_all_scheduled_teams(spark, tmp_path):
    names = ["Bo Walsh", "BO WALSH", "Bo Walsh", "Cedar", "Dogwood", "Juniper", "Maple"]
    balls = [
        make_ball(n, match_id=n, bowler=name, runs_off_bat=0 if " " in name else 4)
        for n, name in enumerate(names * 20)
    ]
    schedule = [{"line_no": 1, "team": "herons ", "opponent": "Newcomers"}]
    data_dir = write_tables(tmp_path, raw_deliveries=balls, raw_fixtures=schedule)
    plans = collect_plans(bowling_plan_advice(spark, data_dir))
    assert Counter(plans["Herons", "Newcomers"]) == dict.fromkeys(names[2:], 10)
    assert plans["Newcomers", "Herons"] == [None] * 50 and len(plans) == 2


def test_plan_accounts_for_phases_matchups_and_transfers(spark, tmp_path):
    def get_runs(bowler, batter, position):
        if bowler == "Closer":
            return 0 if position > 40 else 2
        return (
            4
            if (bowler, batter) in {("Left-armer", "Otter"), ("Spinner", "Gull")}
            else 1
        )

    bowlers = ["Closer", "Left-armer", "Spinner", "Steady A", "Steady B", "Steady C"]
    matchups = product(bowlers, ["Otter", "Gull"], [1.1, 20.1, 45.1], range(100))
    balls = [
        make_ball(
            n, bowler=bowler, striker=batter, batting_team=f"{batter}s", ball=position
        )
        | {"runs_off_bat": get_runs(bowler, batter, position)}
        for n, (bowler, batter, position, _) in enumerate(matchups)
    ]
    balls += [make_ball(-n, bowler="Departed", season="2021/22") for n in range(1, 900)]
    match_rows = [make_match_line(1), make_match_line(2, team1="Gulls")]
    data_dir = write_tables(tmp_path, raw_deliveries=balls, raw_matches=match_rows)

    advice_df = bowling_plan_advice(spark, data_dir)

    assert len(collect_plans(advice_df)) == 4
    herons_df = advice_df.filter("team = 'Herons'")
    likely_batters = collect_sorted_rows(
        herons_df.select("opponent", "likely_batters").distinct()
    )
    assert likely_batters == [("Gulls", ["Gull"]), ("Otters", ["Otter"])]
    plans = collect_plans(herons_df)
    assert set(plans["Herons", "Otters"]) == set(bowlers) - {"Left-armer"}
    assert set(plans["Herons", "Gulls"]) == set(bowlers) - {"Spinner"}
    assert all(overs[40:].count("Closer") == 5 for overs in plans.values())
