WITH balls AS ${scored_balls}, targets AS (
    SELECT match_id, sum(total)::BIGINT + 1 AS target_runs FROM balls WHERE innings = 1 GROUP BY ALL
)
SELECT delivery_id, match_id, target_runs,
    greatest(target_runs - sum(total) OVER so_far, 0)::BIGINT AS runs_needed,
    greatest(300 - count(*) FILTER (is_legal) OVER so_far, 0) AS balls_left,
    greatest(10 - count(*) FILTER (is_wicket) OVER so_far, 0) AS wickets_left,
    6 * runs_needed / nullif(balls_left, 0) AS required_rate
FROM balls JOIN targets USING (match_id)
WHERE innings = 2
WINDOW so_far AS (PARTITION BY match_id ORDER BY delivery_id)
