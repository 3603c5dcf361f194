WITH players AS (
    SELECT season, team, player_name, sum(if(at_bat, runs, 0))::BIGINT AS scored,
        count(*) FILTER (at_bat) AS faced, sum(runs) FILTER (NOT at_bat) AS given,
        count(*) FILTER (took_wicket) AS wickets
    FROM ${credited_balls}
    WHERE season <> '' AND team <> '' AND player_name <> ''
    GROUP BY ALL
), bowlers AS (
    SELECT *, 'bowler' AS picked_as, row_number()
        OVER (PARTITION BY season, team ORDER BY wickets DESC, given, player_name) AS pick
    FROM players
    WHERE given IS NOT NULL
    QUALIFY pick <= 5
), batters AS (
    SELECT *, 'batter' AS picked_as, row_number()
        OVER (PARTITION BY season, team ORDER BY scored DESC, faced, player_name) AS pick
    FROM players ANTI JOIN bowlers USING (season, team, player_name)
    WHERE faced > 0
    QUALIFY pick <= 6
)
SELECT season, team, player_name, picked_as, pick::INT AS pick_no, scored AS runs, wickets
FROM (FROM bowlers UNION ALL FROM batters)
