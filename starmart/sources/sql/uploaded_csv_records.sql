-- The accepted lines of each upload's newest files, as maps from header to field: all of them in
-- text, and only those of the right form in whole and in fraction.
WITH records AS (
    SELECT *, list_distinct(header) AS names,
        list_transform(names, lambda name: fields[list_position(header, name)]) AS texts
    FROM ${uploaded_csv_lines}
    WHERE line_no > 1 AND accepted AND NOT superseded
)
SELECT upload_id, file_path, line_no,
    map(names, texts) AS text,
    map(names, list_transform(texts, lambda t: regexp_extract(t, '^-?\d+$'))) AS whole,
    map(names, list_transform(texts, lambda t: regexp_extract(t, '^-?\d+(\.\d+)?$'))) AS fraction
FROM records
