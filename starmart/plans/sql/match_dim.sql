SELECT 'S2023-' || coalesce(try_cast(p.ranking AS INT), 0) AS season_id, match_number,
    season_id || '-M' || match_number AS match_id, team1, team2, match_date AS "date",
    coalesce(v.venue_id, 'UNK01') AS venue_id, toss_winner, toss_decision, player_of_match,
    umpire1, umpire2, reserve_umpire,
    if(match_referee = '', 'N/A', match_referee) AS match_referee, winner,
    coalesce(try_cast(winner_wickets AS INT), 0) AS winner_wickets, match_type,
    coalesce(try_cast(winner_runs AS INT), 0) AS winner_runs
FROM raw_matches AS m
LEFT JOIN raw_points AS p ON p.team = m.team1
LEFT JOIN ${venue_ids} AS v ON v.venue = m.venue
