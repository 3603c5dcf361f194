WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, received_at) - to_minutes(unnest([0, 30]))
        AS window_start
    FROM raw_deliveries
)
SELECT window_start, venue, count(*) AS row_count,
    sum(coalesce(runs_off_bat, 0) + coalesce(extras, 0))::BIGINT AS runs,
    count(*) FILTER (match_id IS NULL OR striker IS NULL OR bowler IS NULL) AS keyless_rows
FROM windowed
GROUP BY window_start, venue
