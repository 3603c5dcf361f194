WITH match_keys AS (
    SELECT match_number AS match_id, arg_max(match_key, line_no) AS last_key,
        arg_max(match_key, line_no) FILTER (received_at < '2023-01-01') AS early_key
    FROM ${keyed_match_lines}
    GROUP BY match_number
)
SELECT match_id, coalesce(early_key, 'Unknown-' || match_id) AS old_key,
    coalesce(last_key, 'Unknown-' || match_id) AS new_key, count(*) AS ball_rows,
    CASE WHEN last_key IS NULL THEN 'orphan' WHEN early_key IS NULL THEN 'resolved'
        WHEN early_key <> last_key THEN 'rekeyed' ELSE 'kept' END AS outcome
FROM raw_deliveries LEFT JOIN match_keys USING (match_id)
WHERE match_id IS NOT NULL AND received_at < '2023-01-01'
GROUP BY ALL
