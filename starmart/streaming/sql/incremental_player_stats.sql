SELECT * FROM ${named_player_stats}
