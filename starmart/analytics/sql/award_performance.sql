WITH figures AS (
    SELECT match_id, player_name, (sum(runs) FILTER (at_bat))::BIGINT AS runs,
        (sum(took_wicket::INT) FILTER (NOT at_bat))::BIGINT AS wickets, list(DISTINCT team) AS teams
    FROM ${credited_balls}
    WHERE player_name IS NOT NULL
    GROUP BY match_id, player_name
), placed AS (
    SELECT *, rank() OVER (PARTITION BY match_id ORDER BY runs DESC NULLS LAST) AS by_runs,
        rank() OVER (PARTITION BY match_id ORDER BY wickets DESC NULLS LAST) AS by_wickets
    FROM figures
)
SELECT match_number, player_of_match, runs, if(runs IS NULL, NULL, by_runs)::INT AS runs_place,
    wickets, if(wickets IS NULL, NULL, by_wickets)::INT AS wickets_place,
    coalesce(list_contains(teams, nullif(winner, '')), false) AS on_winning_side
FROM ${current_matches}
LEFT JOIN placed ON match_id = match_number AND player_name = player_of_match
WHERE player_of_match <> ''
