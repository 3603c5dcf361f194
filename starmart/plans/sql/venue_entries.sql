-- The venue dimension with the position of each entry.
WITH entries AS (
    SELECT 0 AS list_id, entry_no, 'stadiums' AS origin, venue, city, state, country
    FROM raw_stadiums
    UNION ALL
    SELECT 0, row_number() OVER (ORDER BY venue, city), 'matches', venue, city, NULL, NULL
    FROM (SELECT DISTINCT coalesce(venue, '') AS venue, coalesce(city, '') AS city FROM raw_matches)
    WHERE NOT EXISTS (FROM raw_stadiums)
)
SELECT * FROM ${coded_venues}
