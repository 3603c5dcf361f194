WITH first_loads AS (
    SELECT player_name, year(received_at)::INT AS load_year, min(team) AS team
    FROM ${name_uses}
    WHERE player_name IS NOT NULL
    GROUP BY player_name, load_year
    QUALIFY load_year = min(load_year) OVER (PARTITION BY player_name)
)
SELECT player_name, team,
    (row_number() OVER (ORDER BY load_year, player_name))::INT AS player_id, load_year
FROM first_loads
