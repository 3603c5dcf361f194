WITH played AS (
    SELECT match_id, (sum(total) FILTER (innings = 1))::BIGINT AS first_runs,
        (sum(total) FILTER (innings = 2))::BIGINT AS second_runs,
        CASE WHEN first_runs > second_runs THEN min(batting_team) FILTER (innings = 1)
            WHEN first_runs < second_runs THEN min(batting_team) FILTER (innings = 2)
        END AS derived_winner
    FROM ${scored_balls}
    WHERE match_id IS NOT NULL AND innings IN (1, 2)
    GROUP BY match_id
)
SELECT coalesce(p.match_id, m.match_number) AS match_id, first_runs, second_runs, derived_winner,
    nullif(winner, '') AS recorded_winner,
    CASE WHEN m.match_number IS NULL THEN 'no_match_line' WHEN p.match_id IS NULL THEN 'no_balls'
        WHEN recorded_winner IS NULL THEN 'no_result' WHEN derived_winner IS NULL THEN 'undecided'
        WHEN derived_winner = recorded_winner THEN 'agrees' ELSE 'differs' END AS status
FROM played AS p FULL JOIN ${current_matches} AS m ON m.match_number = p.match_id
