WITH per_match AS (
    SELECT player_name, match_id, sum(runs) FILTER (at_bat) AS score,
        count(*) FILTER (at_bat) AS faced, sum(runs) FILTER (NOT at_bat) AS given,
        count(*) FILTER (NOT at_bat) AS bowled, count(*) FILTER (took_wicket) AS taken
    FROM ${credited_balls}
    WHERE match_id IS NOT NULL AND player_name IS NOT NULL
    GROUP BY ALL
)
SELECT player_name, count(*) AS match_count, coalesce(sum(score), 0)::BIGINT AS runs,
    sum(faced)::BIGINT AS balls_faced, 100 * sum(score) / sum(faced) AS strike_rate,
    max(score)::BIGINT AS high_score, count(*) FILTER (score BETWEEN 50 AND 99) AS fifties,
    count(*) FILTER (score > 99) AS hundreds, sum(taken)::BIGINT AS wickets,
    6 * sum(given) / sum(bowled) AS economy_rate,
    first(taken || '/' || given ORDER BY taken DESC, given) FILTER (bowled > 0) AS best_bowling
FROM per_match
GROUP BY player_name
