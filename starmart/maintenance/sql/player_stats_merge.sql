WITH figures AS (
    SELECT match_id, player_name,
        CASE WHEN bool_and(at_bat) THEN 'Batsman' WHEN bool_or(at_bat) THEN 'All-rounder'
            ELSE 'Bowler' END AS "role",
        sum(if(at_bat, runs, 0))::BIGINT AS runs_scored, count(*) FILTER (at_bat) AS balls_faced,
        sum(if(at_bat, 0, runs))::BIGINT AS runs_given,
        count(*) FILTER (NOT at_bat) AS balls_bowled, count(*) FILTER (took_wicket) AS wickets,
        CASE WHEN max(received_at) < '2023-01-01' THEN 'unchanged'
            WHEN min(received_at) >= '2023-01-01' THEN 'inserted' ELSE 'updated' END AS change
    FROM ${credited_balls}
    WHERE match_id IS NOT NULL AND player_name IS NOT NULL
    GROUP BY match_id, player_name
)
SELECT * EXCLUDE (change),
    coalesce(round((runs_scored / nullif(balls_faced, 0) * 100)::TEXT::DECIMAL(38, 20), 2), 0)
        ::DOUBLE AS strike_rate,
    coalesce(round((runs_given / (nullif(balls_bowled, 0) / 6))::TEXT::DECIMAL(38, 20), 2), 0)
        ::DOUBLE AS economy_rate,
    change
FROM figures
