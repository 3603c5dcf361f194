WITH lines AS (
    SELECT match_number, line_no, received_at, {
        'match_id': match_key, 'venue_id': coalesce(venue_id, 'UNK01'), 'team1': team1,
        'team2': team2, 'winner': winner
    } AS attributes
    FROM ${keyed_match_lines} LEFT JOIN ${venue_ids} USING (venue)
    WHERE match_number IS NOT NULL
), compared AS (
    SELECT match_number, arg_max(attributes, line_no) AS now,
        arg_max(attributes, line_no) FILTER (received_at < '2023-01-01') AS earlier
    FROM lines
    GROUP BY match_number
)
SELECT match_number, now.*,
    CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier IS DISTINCT FROM now THEN 'updated'
        ELSE 'unchanged' END AS change
FROM compared
