WITH uses(lookup, name, in_matches) AS (
    SELECT 'team', unnest([team1, team2]), true FROM raw_matches
    UNION ALL SELECT 'team', unnest([batting_team, bowling_team]), false FROM raw_deliveries
    UNION ALL SELECT 'venue', venue, true FROM raw_matches
    UNION ALL SELECT 'venue', venue, false FROM raw_deliveries
), known(lookup, name) AS (
    SELECT 'team', team FROM raw_points UNION SELECT 'venue', venue FROM raw_stadiums
), missed AS (
    SELECT lookup, name AS missed_value, count(*) FILTER (in_matches) AS match_uses,
        count(*) FILTER (NOT in_matches) AS delivery_uses
    FROM uses ANTI JOIN known USING (lookup, name)
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, min(k.name) AS suggestion
FROM missed AS m
LEFT JOIN known AS k
    ON k.lookup = m.lookup AND lower(trim(k.name, ' ')) = lower(trim(m.missed_value, ' '))
GROUP BY ALL
