WITH counted AS (
    SELECT file_id, upload_id, (count(DISTINCT file_path) FILTER (file_path IN (
        'raw/deliveries.csv', 'raw/matches.csv', 'raw/points_table.csv', 'raw/stadiums.json'
    )) OVER (PARTITION BY upload_id ORDER BY file_id))::INT AS files_present
    FROM upload_files
)
SELECT *, CASE WHEN files_present < 4 THEN 'wait'
    WHEN file_id = min(file_id) OVER (PARTITION BY upload_id, files_present) THEN 'start'
    ELSE 'rerun' END AS decision
FROM counted
