WITH scores AS (
    SELECT season, player_name,
        unnest(['runs', 'sixes', 'wickets', 'strike_rate', 'economy']) AS board,
        unnest([
            sum(runs) FILTER (at_bat),
            count(*) FILTER (at_bat AND runs = 6),
            count(*) FILTER (took_wicket),
            CASE WHEN count(*) FILTER (at_bat) >= 120
                THEN 100 * sum(runs) FILTER (at_bat) / count(*) FILTER (at_bat) END,
            CASE WHEN count(*) FILTER (NOT at_bat) >= 120
                THEN 6 * sum(runs) FILTER (NOT at_bat) / count(*) FILTER (NOT at_bat) END
        ]) AS score
    FROM ${credited_balls}
    WHERE season IS NOT NULL AND player_name <> ''
    GROUP BY season, player_name
)
SELECT season, board, player_name, score,
    (rank() OVER (PARTITION BY season, board ORDER BY if(board = 'economy', score, -score)))::INT
        AS place
FROM scores
WHERE score > 0 OR (score IS NOT NULL AND board IN ('strike_rate', 'economy'))
QUALIFY place <= 10
