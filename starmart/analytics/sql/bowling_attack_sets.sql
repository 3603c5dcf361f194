WITH RECURSIVE used AS (
    SELECT DISTINCT bowling_team AS team, match_id, bowler
    FROM raw_deliveries
    WHERE match_id IS NOT NULL AND bowling_team <> '' AND bowler <> ''
), subsets AS (
    SELECT team, match_id, [bowler] AS bowlers FROM used
    UNION ALL
    SELECT team, match_id, list_append(bowlers, bowler)
    FROM subsets JOIN used USING (team, match_id)
    WHERE bowler > bowlers[-1] AND len(bowlers) < 4
)
SELECT team, bowlers, len(bowlers)::INT AS set_size, count(*) AS match_count,
    count(*) FILTER (winner = team) AS wins
FROM subsets LEFT JOIN ${current_matches} ON match_number = match_id
WHERE len(bowlers) >= 2
GROUP BY team, bowlers
HAVING count(*) >= 3
