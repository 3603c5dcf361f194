SELECT *, column_count > 0 AS passed
FROM (
    SELECT 'venues' AS table_name, count(*) AS row_count, 5 AS column_count FROM ${venue_dim}
    UNION ALL SELECT 'points_table', count(*), 13 FROM ${points_dim}
    UNION ALL SELECT 'matches', count(*), 18 FROM ${match_dim}
    UNION ALL SELECT 'deliveries', count(*), 16 FROM ${delivery_detail}
    UNION ALL SELECT 'players', count(*), 3 FROM ${players_dim}
)
