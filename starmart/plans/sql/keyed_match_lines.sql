-- Every match line with its key, by the last ranking listed for its first team.
WITH rankings AS (
    SELECT team, ranking FROM raw_points
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY line_no DESC) = 1
)
SELECT m.*, 'S2023-' || coalesce(r.ranking, 0) || '-M' || m.match_number AS match_key
FROM raw_matches AS m LEFT JOIN rankings AS r ON r.team = m.team1
