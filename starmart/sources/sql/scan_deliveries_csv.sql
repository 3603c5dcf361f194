SELECT upload_id, line_no,
    try_cast(whole['match_id'] AS BIGINT) AS match_id,
    text['season'] AS season,
    CASE WHEN regexp_full_match(text['start_date'], '\d{4}-\d{2}-\d{2}')
        AND text['start_date'] >= '0001' THEN try_cast(text['start_date'] AS DATE)
    END AS start_date,
    text['venue'] AS venue,
    try_cast(whole['innings'] AS INT) AS innings,
    try_cast(try_cast(fraction['ball'] AS DOUBLE) AS FLOAT) AS ball,
    text['batting_team'] AS batting_team,
    text['bowling_team'] AS bowling_team,
    text['striker'] AS striker,
    text['non_striker'] AS non_striker,
    text['bowler'] AS bowler,
    try_cast(whole['runs_off_bat'] AS INT) AS runs_off_bat,
    try_cast(whole['extras'] AS INT) AS extras,
    try_cast(fraction['wides'] AS DOUBLE) AS wides,
    try_cast(fraction['legbyes'] AS DOUBLE) AS legbyes,
    try_cast(fraction['byes'] AS DOUBLE) AS byes,
    try_cast(fraction['noballs'] AS DOUBLE) AS noballs,
    text['wicket_type'] AS wicket_type,
    text['player_dismissed'] AS player_dismissed
FROM ${uploaded_csv_records}
WHERE file_path = 'raw/deliveries.csv'
