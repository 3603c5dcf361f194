WITH versions AS (
    SELECT striker, coalesce(runs_off_bat, 0) AS runs,
        if(play_day IS NULL, 'unknown', start_date[1:7]) AS play_month,
        received_at < '2024-01-01' AS is_early,
        max(received_at) OVER (PARTITION BY delivery_id) >= '2024-01-01' AS is_touched,
        striker IS NOT NULL AND is_early AND 1 = row_number()
            OVER (PARTITION BY delivery_id, is_early ORDER BY received_at DESC) AS counted_first,
        striker IS NOT NULL AND 1 = row_number()
            OVER (PARTITION BY delivery_id ORDER BY received_at DESC) AS counted_last
    FROM ${dated_deliveries}
)
SELECT play_month, bool_or(is_touched) AS rebuilt,
    sum(if(counted_first, runs, 0))::BIGINT AS runs_before,
    count(DISTINCT striker) FILTER (counted_last) AS strikers,
    count(*) FILTER (counted_last) AS balls, sum(if(counted_last, runs, 0))::BIGINT AS runs
FROM versions
GROUP BY play_month
