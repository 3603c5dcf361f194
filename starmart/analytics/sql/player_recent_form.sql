WITH dated AS (
    SELECT *, min(play_day) OVER (PARTITION BY match_id) AS match_day
    FROM ${dated_deliveries}
    WHERE match_id IS NOT NULL
), scores AS (
    SELECT striker, match_id, match_day, sum(coalesce(runs_off_bat, 0))::BIGINT AS runs,
        count(*) AS balls
    FROM dated
    WHERE striker IS NOT NULL AND match_day IS NOT NULL
    GROUP BY ALL
)
SELECT striker, match_id, match_day, runs, avg(runs) OVER last_five AS last_five_mean,
    100 * sum(runs) OVER last_five / sum(balls) OVER last_five AS last_five_strike_rate,
    (match_day - max(match_day) OVER last_five)::INT AS days_since_last,
    coalesce(sum(runs) OVER last_month, 0)::BIGINT AS runs_last_30_days
FROM scores
WINDOW last_five AS (
    PARTITION BY striker ORDER BY match_day, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
), last_month AS (
    PARTITION BY striker ORDER BY match_day
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
