-- Each numbered match once, by its last line; match_day is null unless it is a valid dd/MM/yy.
SELECT *,
    CASE WHEN regexp_full_match(match_date, '\d{2}/\d{2}/\d{2}') THEN try_cast(
        '20' || match_date[7:8] || '-' || match_date[4:5] || '-' || match_date[1:2] AS DATE
    ) END AS match_day
FROM raw_matches
WHERE match_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_number ORDER BY line_no DESC) = 1
