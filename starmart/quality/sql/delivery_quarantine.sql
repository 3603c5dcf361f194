WITH checked AS (
    SELECT delivery_id, received_at, match_id, list_filter([
        if(match_id IN (SELECT match_number FROM raw_matches), NULL, 'unknown_match'),
        if(play_day IS NOT NULL, NULL, 'bad_date'),
        if(innings BETWEEN 1 AND 4 AND ball >= 0 AND ball < 50, NULL, 'bad_position'),
        if('' NOT IN (batting_team, bowling_team, striker, non_striker, bowler),
            NULL, 'missing_name'),
        if(runs_off_bat BETWEEN 0 AND 6, NULL, 'bad_runs'),
        if(extras = coalesce(list_sum([wides, noballs, byes, legbyes]), 0), NULL, 'bad_extras'),
        if(coalesce(wicket_type, '') = '' OR nullif(player_dismissed, '') IN (striker, non_striker),
            NULL, 'bad_dismissal')
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM ${dated_deliveries}
)
SELECT * FROM checked WHERE len(reasons) > 0
