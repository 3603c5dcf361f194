SELECT upload_id, line_no,
    text['season'] AS season,
    text['team1'] AS team1,
    text['team2'] AS team2,
    text['date'] AS "date",
    try_cast(whole['match_number'] AS BIGINT) AS match_number,
    text['venue'] AS venue,
    text['city'] AS city,
    text['toss_winner'] AS toss_winner,
    text['toss_decision'] AS toss_decision,
    text['player_of_match'] AS player_of_match,
    text['umpire1'] AS umpire1,
    text['umpire2'] AS umpire2,
    text['reserve_umpire'] AS reserve_umpire,
    text['match_referee'] AS match_referee,
    text['winner'] AS winner,
    try_cast(whole['winner_wickets'] AS INT) AS winner_wickets,
    text['match_type'] AS match_type,
    try_cast(whole['winner_runs'] AS INT) AS winner_runs
FROM ${uploaded_csv_records}
WHERE file_path = 'raw/matches.csv'
