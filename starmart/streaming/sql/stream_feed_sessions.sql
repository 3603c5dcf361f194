WITH gaps AS (
    SELECT match_id, received_at, coalesce(runs_off_bat, 0) + coalesce(extras, 0) AS total,
        received_at - INTERVAL 15 MINUTE
            > lag(received_at) OVER (PARTITION BY match_id ORDER BY received_at) AS after_silence
    FROM raw_deliveries
    WHERE match_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY match_id ORDER BY received_at)
        AS session_no
    FROM gaps
)
SELECT match_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS row_count,
    sum(total)::BIGINT AS runs
FROM numbered
GROUP BY match_id, session_no
