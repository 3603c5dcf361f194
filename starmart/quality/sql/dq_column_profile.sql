WITH declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text,
        data_type IN ('BIGINT', 'DOUBLE') AS is_number
    FROM information_schema.columns
    WHERE table_name IN ('raw_deliveries', 'raw_matches', 'raw_points', 'raw_stadiums')
), cells AS (
    SELECT 'raw_deliveries' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM raw_deliveries)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_matches', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_matches)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_points', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_points)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_stadiums', * FROM (SELECT COLUMNS(*)::TEXT FROM raw_stadiums)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT d.table_name, d.column_name, count(name) AS row_count,
    count(name) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count, (max(length(cell)) FILTER (is_text))::INT AS max_length,
    min(try_cast(cell AS DOUBLE)) FILTER (is_number) AS min_value,
    max(try_cast(cell AS DOUBLE)) FILTER (is_number) AS max_value
FROM declared AS d LEFT JOIN cells AS c ON c.table_name = d.table_name AND c.name = d.column_name
GROUP BY d.table_name, d.column_name
