WITH outcomes(table_name, column_name, rule_name, violations) AS (
    SELECT 'raw_deliveries', 'match_id', 'not_null', count(*) - count(match_id) FROM raw_deliveries
    UNION ALL
    SELECT 'raw_deliveries', 'striker', 'not_null', count(*) - count(striker) FROM raw_deliveries
    UNION ALL
    SELECT 'raw_deliveries', 'bowler', 'not_null', count(*) - count(bowler) FROM raw_deliveries
    UNION ALL
    SELECT 'raw_matches', 'match_number', 'not_null', count(*) - count(match_number)
    FROM raw_matches
    UNION ALL
    SELECT 'raw_points', 'team', 'not_null', count(*) - count(team) FROM raw_points
    UNION ALL
    SELECT 'raw_stadiums', 'venue', 'not_null', count(*) - count(venue) FROM raw_stadiums
    UNION ALL
    SELECT 'raw_deliveries', 'delivery_id', 'unique',
        count(delivery_id) - count(DISTINCT delivery_id)
    FROM raw_deliveries
    UNION ALL
    SELECT 'raw_matches', 'match_number', 'unique',
        count(match_number) - count(DISTINCT match_number)
    FROM raw_matches
    UNION ALL
    SELECT 'raw_points', 'team', 'unique', count(team) - count(DISTINCT team) FROM raw_points
    UNION ALL
    SELECT 'raw_stadiums', 'venue', 'unique', count(venue) - count(DISTINCT venue) FROM raw_stadiums
    UNION ALL
    SELECT 'raw_deliveries', 'match_id', 'foreign_key', count(match_id)
    FROM raw_deliveries ANTI JOIN raw_matches ON match_number = match_id
    UNION ALL
    SELECT 'raw_matches', 'team1', 'foreign_key', count(team1)
    FROM raw_matches ANTI JOIN raw_points ON team = team1
    UNION ALL
    SELECT 'raw_matches', 'team2', 'foreign_key', count(team2)
    FROM raw_matches ANTI JOIN raw_points ON team = team2
    UNION ALL
    SELECT 'raw_matches', 'venue', 'foreign_key', count(venue)
    FROM raw_matches ANTI JOIN raw_stadiums USING (venue)
)
SELECT *, violations = 0 AS passed FROM outcomes
