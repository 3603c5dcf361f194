WITH paths AS (
    SELECT upload_id, file_path, min(arrived_at) AS first_at, count(*) AS files,
        ['raw/deliveries.csv', 'raw/matches.csv', 'raw/points_table.csv', 'raw/stadiums.json']
            AS required,
        list_contains(required, file_path) AS is_required
    FROM upload_files
    GROUP BY upload_id, file_path
), uploads AS (
    SELECT upload_id, required, list(file_path) AS present,
        max(first_at) FILTER (is_required) AS last_first_at,
        coalesce(sum(files - 1) FILTER (is_required), 0)::BIGINT AS resent_files,
        coalesce(sum(files) FILTER (NOT is_required), 0)::BIGINT AS other_files
    FROM paths
    GROUP BY upload_id, required
)
SELECT upload_id, list_has_all(present, required) AS ready,
    list_filter(required, lambda path: NOT list_contains(present, path)) AS missing,
    CASE WHEN ready THEN last_first_at END AS ready_at, resent_files, other_files
FROM uploads
