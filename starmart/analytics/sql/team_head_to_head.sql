WITH meetings AS (
    SELECT *, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b,
        CASE WHEN winner IN (team1, team2) THEN winner END AS won_by
    FROM ${current_matches}
    WHERE team1 <> team2
)
SELECT team_a, team_b, count(*) AS played, count(*) FILTER (won_by = team_a) AS wins_a,
    count(*) FILTER (won_by = team_b) AS wins_b, played - wins_a - wins_b AS undecided,
    max(winner_runs) FILTER (won_by IS NOT NULL AND winner_runs > 0) AS widest_run_margin,
    max(match_day) AS last_played,
    last(won_by ORDER BY match_day, match_number) FILTER (match_day IS NOT NULL) AS last_winner
FROM meetings
GROUP BY team_a, team_b
