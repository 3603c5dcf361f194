-- Every row of the ball feed three times, once for each player that it names.
WITH balls AS ${dated_deliveries}
SELECT striker AS player_name, batting_team AS team, play_day, received_at FROM balls
UNION ALL SELECT non_striker, batting_team, play_day, received_at FROM balls
UNION ALL SELECT bowler, bowling_team, play_day, received_at FROM balls
