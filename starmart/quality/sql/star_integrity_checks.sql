WITH venues AS ${venue_dim}, points AS ${points_dim}, fixtures AS ${match_dim},
balls AS ${delivery_detail}, players AS ${players_dim}, facts AS ${player_stats},
outcomes(table_name, column_name, rule_name, violations) AS (
    SELECT 'venues', 'venue_id', 'unique', count(venue_id) - count(DISTINCT venue_id) FROM venues
    UNION ALL
    SELECT 'points_table', 'season_id', 'unique', count(season_id) - count(DISTINCT season_id)
    FROM points
    UNION ALL
    SELECT 'matches', 'match_id', 'unique', count(match_id) - count(DISTINCT match_id) FROM fixtures
    UNION ALL
    SELECT 'players', 'player_id', 'unique', count(player_id) - count(DISTINCT player_id)
    FROM players
    UNION ALL
    SELECT 'matches', 'venue_id', 'foreign_key', count(venue_id)
    FROM fixtures ANTI JOIN venues USING (venue_id)
    UNION ALL
    SELECT 'matches', 'season_id', 'foreign_key', count(season_id)
    FROM fixtures ANTI JOIN points USING (season_id)
    UNION ALL
    SELECT 'deliveries', 'match_id', 'foreign_key', count(match_id)
    FROM balls ANTI JOIN fixtures USING (match_id)
    UNION ALL
    SELECT 'player_stats', 'match_id', 'foreign_key', count(match_id)
    FROM facts ANTI JOIN fixtures USING (match_id)
    UNION ALL
    SELECT 'player_stats', 'player_id', 'foreign_key', count(player_id)
    FROM facts ANTI JOIN players USING (player_id)
    UNION ALL
    SELECT 'player_stats', 'match_id', 'not_null', count(*) - count(match_id) FROM facts
    UNION ALL
    SELECT 'player_stats', 'player_id', 'not_null', count(*) - count(player_id) FROM facts
)
SELECT *, violations = 0 AS passed FROM outcomes
