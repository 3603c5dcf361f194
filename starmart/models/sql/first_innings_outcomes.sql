-- The first innings that get a forecast, with their runs after 25 overs and at the end.
SELECT match_id, (sum(total) FILTER (ball < 25))::BIGINT AS halfway_runs,
    sum(total)::BIGINT AS final_runs
FROM ${scored_balls}
WHERE innings = 1 AND match_id IS NOT NULL AND ball IS NOT NULL
GROUP BY match_id
HAVING min(ball) < 25 AND max(ball) >= 25 AND min(season) = '2023/24'
