SELECT delivery_id, match_id, nullif(venue, '') AS venue, innings, ball,
    nullif(batting_team, '') AS batting_team, nullif(bowling_team, '') AS bowling_team,
    nullif(striker, '') AS striker, nullif(non_striker, '') AS non_striker,
    nullif(bowler, '') AS bowler, runs_off_bat, extras, wides, legbyes, byes, noballs,
    nullif(wicket_type, '') AS wicket_type, nullif(player_dismissed, '') AS player_dismissed
FROM raw_deliveries
