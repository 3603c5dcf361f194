"""Tests comparing team ratings and player networks with Python reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.definitions import sql_definition
from starmart.functions.cricket import BOWLER_DISMISSALS
from starmart.ratings.player_networks import partnership_components, player_duel_rank
from starmart.ratings.team_strength import team_adjusted_ratings, team_elo_ratings
from tests.support import brute_force
from tests.support.results import assert_same_rows, collect_sorted_rows, run_sql


def read_decided_games(data_dir):
    """Yield (team, opponent, won, day) for both teams in each match that has a winner."""
    _, matches = run_sql(
        data_dir,
        f"""SELECT team1, team2, winner, match_day FROM ({sql_definition("current_matches")})
            WHERE team1 <> team2 AND winner IN (team1, team2)""",
    )
    for team1, team2, winner, day in matches:
        yield team1, team2, winner == team1, day
        yield team2, team1, winner == team2, day


@pytest.mark.side_by_side
def test_elo_ratings_update_monthly(spark, any_dir):
    games_by_month = defaultdict(lambda: defaultdict(list))
    for team, opponent, won, day in read_decided_games(any_dir):
        if day:
            games_by_month[day.replace(day=1)][team].append((opponent, won))
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month in sorted(games_by_month):
        prior_ratings = ratings.copy()
        for team, games in games_by_month[month].items():
            wins = sum(won for _, won in games)
            expected_wins = sum(
                1 / (1 + 10 ** ((prior_ratings[other] - prior_ratings[team]) / 400))
                for other, _ in games
            )
            ratings[team] += 64 * (wins - expected_wins) / len(games)
            expected.append((team, month, len(games), wins, ratings[team]))
    assert_same_rows(team_elo_ratings(spark, any_dir).collect(), expected)


@pytest.mark.side_by_side
def test_adjusted_ratings_match_colley_solution(spark, any_dir):
    games = list(read_decided_games(any_dir))
    teams = sorted({team for team, *_ in games})
    matchup_counts = np.zeros((len(teams), len(teams)))
    wins = np.zeros(len(teams))
    for team, opponent, is_win, _ in games:
        matchup_counts[teams.index(team), teams.index(opponent)] += 1
        wins[teams.index(team)] += is_win
    games_played = matchup_counts.sum(axis=1)
    expected_ratings = np.linalg.solve(
        np.diag(2 + games_played) - matchup_counts, 1 + wins - games_played / 2
    )

    rows = collect_sorted_rows(team_adjusted_ratings(spark, any_dir))

    assert [row[:3] for row in rows] == list(
        zip(teams, wins, games_played - wins, strict=True)
    )
    assert [row[3] for row in rows] == pytest.approx(expected_ratings, rel=5e-4)
    assert [row[4] for row in rows] == pytest.approx(
        matchup_counts @ expected_ratings / games_played, rel=5e-4
    )


@pytest.mark.side_by_side
def test_duel_scores_match_reference_pagerank(spark, any_dir):
    _, balls = run_sql(
        any_dir,
        f"""SELECT striker, bowler, runs_off_bat, wicket_type
            FROM ({sql_definition("current_balls")})
            WHERE striker <> bowler AND striker <> '' AND bowler <> ''""",
    )
    duels = [
        (striker, bowler) if wicket_type in BOWLER_DISMISSALS else (bowler, striker)
        for striker, bowler, runs, wicket_type in balls
        if wicket_type in BOWLER_DISMISSALS or runs == 6
    ]
    losses = Counter(loser for loser, _ in duels)
    wins = Counter(winner for _, winner in duels)
    players = {*losses, *wins}
    scores = {player: 1 / len(players) for player in players}
    for _ in range(20):
        dangling_mass = sum(scores[player] for player in players if not losses[player])
        contributions = {player: dangling_mass / len(players) for player in players}
        for loser, winner in duels:
            contributions[winner] += scores[loser] / losses[loser]
        scores = {
            player: 0.15 / len(players) + 0.85 * contributions[player]
            for player in players
        }
    expected = [
        (player, wins[player], losses[player], scores[player]) for player in players
    ]
    assert_same_rows(player_duel_rank(spark, any_dir).collect(), expected)


@pytest.mark.side_by_side
def test_partnership_components_match_brute_force(spark, any_dir):
    _, pairs = run_sql(
        any_dir,
        """SELECT DISTINCT least(striker, non_striker), greatest(striker, non_striker)
           FROM raw_deliveries WHERE striker <> non_striker AND '' NOT IN (striker, non_striker)""",
    )
    partner_counts = Counter(player for pair in pairs for player in pair)
    expected = [
        (player, partner_counts[player], min(component), len(component))
        for component in brute_force.find_components(pairs)
        for player in component
    ]
    assert_same_rows(partnership_components(spark, any_dir).collect(), expected)
