WITH totals AS (
    SELECT match_id, (sum(total) FILTER (innings = 1))::BIGINT AS first_total,
        sum(total) FILTER (innings = 2) > first_total AS was_chased
    FROM ${scored_balls}
    GROUP BY match_id
)
SELECT venue, count(*) AS match_count, quantile_cont(first_total, 0.25) AS lower_quartile,
    quantile_cont(first_total, 0.5) AS median_total,
    quantile_cont(first_total, 0.75) AS upper_quartile, count(*) FILTER (was_chased) AS chased,
    max(first_total) FILTER (was_chased) AS highest_chased
FROM totals JOIN ${current_matches} ON match_number = match_id
WHERE venue IS NOT NULL AND first_total IS NOT NULL
GROUP BY venue
