WITH overs AS (
    SELECT match_id, innings, over_no, count(*) AS balls, count(*) FILTER (is_legal) AS legal_balls
    FROM ${scored_balls}
    WHERE match_id IS NOT NULL AND innings IS NOT NULL AND over_no IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT match_id, innings, last_over, unnest(generate_series(0, last_over))::INT AS over_no
    FROM (SELECT match_id, innings, max(over_no) AS last_over FROM overs GROUP BY ALL)
)
SELECT match_id, innings, over_no,
    CASE WHEN legal_balls > 6 THEN 'long' WHEN balls IS NULL THEN 'absent'
        WHEN legal_balls < 6 AND over_no < last_over THEN 'short' END AS problem,
    coalesce(balls, 0) AS balls, coalesce(legal_balls, 0) AS legal_balls
FROM expected LEFT JOIN overs USING (match_id, innings, over_no)
WHERE problem IS NOT NULL
