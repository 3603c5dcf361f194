WITH pairs AS (
    SELECT striker, bowler, count(*) AS balls, count(DISTINCT match_id) AS match_count,
        sum(coalesce(runs_off_bat, 0))::BIGINT AS runs,
        count(*) FILTER (runs_off_bat IN (4, 6)) AS boundaries,
        count(*) FILTER (player_dismissed = striker AND wicket_type IN ${bowler_dismissals})
            AS dismissals
    FROM raw_deliveries
    WHERE striker <> '' AND bowler <> ''
    GROUP BY striker, bowler
)
SELECT *, 100 * runs / balls AS strike_rate,
    100 * (sum(runs) OVER batter - runs) / nullif(sum(balls) OVER batter - balls, 0)
        AS strike_rate_elsewhere
FROM pairs
WINDOW batter AS (PARTITION BY striker)
