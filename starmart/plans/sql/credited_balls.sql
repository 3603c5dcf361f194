-- Every row of the ball feed twice: for its striker, who is at_bat, and for its bowler.
SELECT match_id, season, received_at, striker AS player_name, batting_team AS team,
    true AS at_bat, coalesce(runs_off_bat, 0) AS runs, false AS took_wicket
FROM raw_deliveries
UNION ALL
SELECT match_id, season, received_at, bowler, bowling_team,
    false, coalesce(runs_off_bat, 0), coalesce(wicket_type IN ${bowler_dismissals}, false)
FROM raw_deliveries
