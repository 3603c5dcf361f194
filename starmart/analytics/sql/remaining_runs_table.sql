WITH overs AS (
    SELECT match_id, over_no, sum(total) AS runs, count(*) FILTER (is_wicket) AS wickets
    FROM ${scored_balls}
    WHERE match_id IS NOT NULL AND innings = 1 AND over_no IS NOT NULL
    GROUP BY ALL
), positions AS (
    SELECT over_no,
        sum(wickets) OVER (PARTITION BY match_id ORDER BY over_no) - wickets AS wickets_lost,
        sum(runs) OVER (PARTITION BY match_id ORDER BY over_no DESC) AS remaining
    FROM overs
)
SELECT over_no, wickets_lost::BIGINT AS wickets_lost, count(*) AS observations,
    avg(remaining) AS mean_remaining, stddev_samp(remaining) AS sd_remaining
FROM positions
GROUP BY ALL
