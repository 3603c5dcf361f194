WITH balls AS ${scan_deliveries_csv}, standings AS ${scan_points_csv}, facts AS (
    SELECT upload_id, match_id, striker AS name, match_id IS NULL OR striker IS NULL FROM balls
    UNION SELECT upload_id, match_id, bowler, false FROM balls
), players AS (
    SELECT DISTINCT upload_id, unnest([striker, non_striker, bowler]) AS name FROM balls
), figures AS (
    SELECT upload_id, 'venue' AS figure, 1 AS amount FROM ${venue_fallback}
    UNION ALL SELECT upload_id, 'points', 1 FROM standings
    UNION ALL SELECT m.upload_id, 'match', 1 FROM ${scan_matches_csv} AS m
        LEFT JOIN standings AS s ON s.upload_id = m.upload_id AND s.team = m.team1
    UNION ALL SELECT upload_id, 'delivery', 1 FROM balls
    UNION ALL SELECT upload_id, 'player', 1 FROM players WHERE name IS NOT NULL
    UNION ALL SELECT upload_id, 'fact', 1 FROM facts
    UNION ALL SELECT upload_id, 'runs', coalesce(runs_off_bat, 0) FROM balls
    UNION ALL SELECT upload_id, 'wickets', 1 FROM balls WHERE wicket_type IN ${bowler_dismissals}
)
SELECT upload_id, if(ready, 'loaded', 'waiting') AS status,
    (sum(if(figure = 'venue', amount, 0)) FILTER (ready))::BIGINT AS venue_rows,
    (sum(if(figure = 'points', amount, 0)) FILTER (ready))::BIGINT AS points_rows,
    (sum(if(figure = 'match', amount, 0)) FILTER (ready))::BIGINT AS match_rows,
    (sum(if(figure = 'delivery', amount, 0)) FILTER (ready))::BIGINT AS delivery_rows,
    (sum(if(figure = 'player', amount, 0)) FILTER (ready))::BIGINT AS player_rows,
    (sum(if(figure = 'fact', amount, 0)) FILTER (ready))::BIGINT AS fact_rows,
    (sum(if(figure = 'runs', amount, 0)) FILTER (ready))::BIGINT AS runs_scored,
    (sum(if(figure = 'wickets', amount, 0)) FILTER (ready))::BIGINT AS wickets
FROM ${upload_readiness} LEFT JOIN figures USING (upload_id)
GROUP BY upload_id, ready
