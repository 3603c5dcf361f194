WITH balls AS (
    SELECT * FROM ${current_balls} WHERE match_id IS NOT NULL AND innings IS NOT NULL
), batters AS (
    SELECT match_id, innings, batter, min((delivery_id, crease)) AS came_in
    FROM (SELECT *, unnest([striker, non_striker]) AS batter, unnest([1, 2]) AS crease FROM balls)
    WHERE batter <> ''
    GROUP BY ALL
), scores AS (
    SELECT match_id, innings, striker AS batter, sum(runs_off_bat) AS runs,
        count(*) FILTER (coalesce(wides, 0) <= 0) AS faced,
        count(*) FILTER (runs_off_bat = 4) AS fours, count(*) FILTER (runs_off_bat = 6) AS sixes
    FROM balls
    GROUP BY ALL
), dismissals AS (
    SELECT match_id, innings, player_dismissed AS batter, wicket_type, bowler
    FROM balls
    WHERE wicket_type <> ''
    QUALIFY row_number() OVER (PARTITION BY match_id, innings, batter ORDER BY delivery_id) = 1
)
SELECT match_id, innings, batter,
    (row_number() OVER (PARTITION BY match_id, innings ORDER BY came_in))::INT AS batting_position,
    coalesce(runs, 0)::BIGINT AS runs, coalesce(faced, 0) AS balls, coalesce(fours, 0) AS fours,
    coalesce(sixes, 0) AS sixes, coalesce(wicket_type, 'not out') AS how_out,
    CASE WHEN wicket_type IN ${bowler_dismissals} THEN bowler END AS out_bowler
FROM batters
LEFT JOIN scores USING (match_id, innings, batter)
LEFT JOIN dismissals USING (match_id, innings, batter)
