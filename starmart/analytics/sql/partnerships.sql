WITH balls AS (
    SELECT *, 1 + count(*) FILTER (wicket_type <> '') OVER (
        PARTITION BY match_id, innings ORDER BY delivery_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stand
    FROM ${scored_balls}
    WHERE match_id IS NOT NULL AND innings IS NOT NULL
)
SELECT match_id, innings, stand::INT AS stand_no, first(striker ORDER BY delivery_id) AS batter_a,
    first(non_striker ORDER BY delivery_id) AS batter_b, count(*) AS balls,
    sum(total)::BIGINT AS runs,
    (sum(sum(total)) OVER (PARTITION BY match_id, innings ORDER BY stand))::BIGINT AS score_at_end,
    nullif(last(wicket_type ORDER BY delivery_id), '') AS ended_by
FROM balls
GROUP BY match_id, innings, stand
