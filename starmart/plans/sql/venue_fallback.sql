WITH listed AS ${scan_stadiums_json}, played AS (
    SELECT DISTINCT upload_id, coalesce(venue, '') AS venue, coalesce(city, '') AS city
    FROM ${scan_matches_csv}
    WHERE upload_id NOT IN (SELECT upload_id FROM listed)
), entries AS (
    SELECT upload_id AS list_id, entry_no, 'stadiums' AS origin, venue, city, state, country
    FROM listed
    UNION ALL
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY venue, city), 'matches',
        venue, city, NULL, NULL
    FROM played
)
SELECT list_id AS upload_id, entry_no::INT AS entry_no, origin, venue_id, venue, city, state,
    country
FROM ${coded_venues}
