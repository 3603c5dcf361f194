SELECT delivery_id, d.received_at AS ball_received_at, match_id, bowler, player_dismissed, line_no,
    winner, coalesce(nullif(winner, '') = bowling_team, false) AS for_winner
FROM raw_deliveries AS d
JOIN raw_matches AS m ON m.match_number = d.match_id
    AND m.received_at BETWEEN d.received_at - INTERVAL 48 HOUR AND d.received_at + INTERVAL 48 HOUR
WHERE wicket_type NOT IN ('', 'retired hurt')
