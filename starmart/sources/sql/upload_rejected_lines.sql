SELECT upload_id, file_path, line_no,
    CASE WHEN header IS NULL THEN 'broken_header' WHEN fields IS NULL THEN 'broken_quotes'
        WHEN len(fields) < len(header) THEN 'too_few_fields' ELSE 'too_many_fields'
    END AS rejection,
    line
FROM ${uploaded_csv_lines}
WHERE line_no > 1 AND NOT accepted AND NOT superseded
