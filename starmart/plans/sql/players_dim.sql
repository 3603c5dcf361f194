SELECT player_name, min(team) AS team, (row_number() OVER (ORDER BY player_name))::INT AS player_id
FROM ${name_uses}
WHERE player_name IS NOT NULL
GROUP BY player_name
