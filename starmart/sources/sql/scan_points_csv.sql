SELECT upload_id, line_no,
    try_cast(whole['ranking'] AS INT) AS ranking,
    text['team'] AS team,
    try_cast(whole['matches'] AS INT) AS "matches",
    try_cast(whole['won'] AS INT) AS won,
    try_cast(whole['lost'] AS INT) AS lost,
    try_cast(whole['tie'] AS INT) AS tie,
    try_cast(whole['no results'] AS INT) AS no_results,
    try_cast(whole['points'] AS INT) AS points,
    try_cast(try_cast(fraction['net run rate'] AS DOUBLE) AS FLOAT) AS net_run_rate,
    text['for'] AS "for",
    text['against'] AS against
FROM ${uploaded_csv_records}
WHERE file_path = 'raw/points_table.csv'
