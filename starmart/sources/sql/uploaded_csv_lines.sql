-- Every non-empty line of every uploaded CSV file with its fields and its file's header.
-- Both are null where the quoting is broken.
WITH files AS (
    SELECT file_id, upload_id, file_path,
        file_id < max(file_id) OVER (PARTITION BY upload_id, file_path) AS superseded,
        regexp_split_to_array(file_text, '\r?\n') AS lines
    FROM upload_files
    WHERE file_path IN ('raw/deliveries.csv', 'raw/matches.csv', 'raw/points_table.csv')
), lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM files
), split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        ) END AS fields
    FROM lines
    WHERE line <> ''
)
SELECT split.*, list_transform(head.fields, lambda f: lower(f)) AS header,
    coalesce(len(split.fields) = len(head.fields), false) AS accepted
FROM split LEFT JOIN split AS head ON head.file_id = split.file_id AND head.line_no = 1
