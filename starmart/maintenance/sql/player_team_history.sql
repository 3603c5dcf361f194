WITH days AS (
    SELECT player_name, play_day, min(team) AS team
    FROM ${name_uses}
    WHERE player_name <> '' AND team <> '' AND play_day IS NOT NULL
    GROUP BY player_name, play_day
), runs AS (
    SELECT player_name, team, min(play_day) AS valid_from, count(*) AS playing_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY play_day)
            - row_number() OVER (PARTITION BY player_name, team ORDER BY play_day) AS days_away
        FROM days
    )
    GROUP BY player_name, team, days_away
)
SELECT player_name, (row_number() OVER career)::INT AS version, team, valid_from,
    lead(valid_from) OVER career AS valid_to, valid_to IS NULL AS is_current, playing_days
FROM runs
WINDOW career AS (PARTITION BY player_name ORDER BY valid_from)
