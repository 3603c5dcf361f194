WITH match_keys AS (
    SELECT match_number, arg_max(match_key, line_no) AS match_key
    FROM ${keyed_match_lines}
    GROUP BY match_number
)
SELECT coalesce(k.match_key, 'Unknown-' || d.match_id) AS match_id,
    try_cast(innings AS INT) AS innings, ball::FLOAT AS ball, batting_team, bowling_team, striker,
    non_striker, bowler, try_cast(runs_off_bat AS INT) AS runs_off_bat,
    try_cast(extras AS INT) AS extras, coalesce(wides, 0) AS wides,
    coalesce(legbyes, 0) AS legbyes, coalesce(byes, 0) AS byes, coalesce(noballs, 0) AS noballs,
    if(wicket_type = '', 'N/A', wicket_type) AS wicket_type,
    if(player_dismissed = '', 'N/A', player_dismissed) AS player_dismissed
FROM raw_deliveries AS d LEFT JOIN match_keys AS k ON k.match_number = d.match_id
