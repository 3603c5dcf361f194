WITH balls AS (
    SELECT *, if(runs_off_bat BETWEEN 0 AND 6, runs_off_bat, 0) AS runs
    FROM ${dated_deliveries}
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY received_at DESC) = 1
), credited AS (
    SELECT *, 'player' AS holder_kind, striker AS holder, 250 AS step FROM balls
    UNION ALL SELECT *, 'team', batting_team, 1000 FROM balls
), totals AS (
    SELECT holder_kind, holder, (sum(runs) OVER career // step * step)::BIGINT AS milestone,
        delivery_id, play_day AS reached_on, count(*) OVER career AS balls_taken
    FROM credited
    WHERE holder <> '' AND play_day IS NOT NULL
    WINDOW career AS (PARTITION BY holder_kind, holder ORDER BY play_day, delivery_id)
)
SELECT * FROM totals
WHERE milestone > 0
QUALIFY balls_taken = min(balls_taken) OVER (PARTITION BY holder_kind, holder, milestone)
