SELECT delivery_id, match_id, innings, ball, striker, non_striker, bowler, runs_off_bat, extras,
    wicket_type, player_dismissed, received_at,
    min(received_at) OVER (PARTITION BY delivery_id) AS first_received_at
FROM raw_deliveries
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY received_at DESC) = 1
