SELECT year(received_at)::INT AS load_year, season, count(*) AS row_count,
    count(*) - count(play_day) AS undated_rows, min(play_day) AS first_date,
    max(play_day) AS last_date, count(DISTINCT match_id) AS match_count,
    sum(coalesce(runs_off_bat, 0))::BIGINT AS runs
FROM ${dated_deliveries}
GROUP BY ALL
