SELECT s.match_id, p.player_id, s.* EXCLUDE (match_id, player_name)
FROM ${named_player_stats} AS s LEFT JOIN ${players_dim} AS p ON p.player_name = s.player_name
