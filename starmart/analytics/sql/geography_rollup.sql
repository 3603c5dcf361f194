WITH places AS (
    SELECT * FROM raw_stadiums
    QUALIFY row_number() OVER (PARTITION BY venue ORDER BY entry_no DESC) = 1
), located AS (
    SELECT match_id, runs_off_bat, coalesce(runs_off_bat, 0) + coalesce(extras, 0) AS total,
        coalesce(p.country, 'Unknown') AS country, coalesce(p.state, 'Unknown') AS state,
        coalesce(m.venue, 'Unknown') AS venue
    FROM raw_deliveries
    LEFT JOIN ${current_matches} AS m ON m.match_number = match_id
    LEFT JOIN places AS p ON p.venue = m.venue
)
SELECT CASE grouping(country, state, venue)
        WHEN 0 THEN 'venue' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS geo_level,
    country, state, venue, count(*) AS balls, count(DISTINCT match_id) AS match_count,
    sum(total)::BIGINT AS runs, count(*) FILTER (runs_off_bat = 6) AS sixes,
    6 * avg(total) AS run_rate
FROM located
GROUP BY ROLLUP (country, state, venue)
HAVING count(*) > 0
