-- Every row of the ball feed with its day of play; null unless the text is a valid yyyy-MM-dd.
SELECT *,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND start_date >= '0001'
        THEN try_cast(start_date AS DATE) END AS play_day
FROM raw_deliveries
