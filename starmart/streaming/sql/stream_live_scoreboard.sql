SELECT match_id, innings, sum(total)::BIGINT AS runs, count(*) FILTER (is_wicket) AS wickets,
    count(*) FILTER (is_legal) AS legal_balls, max(delivery_id) AS last_delivery_id,
    last(striker ORDER BY delivery_id) AS striker, last(bowler ORDER BY delivery_id) AS bowler
FROM ${scored_balls}
WHERE match_id IS NOT NULL AND innings IS NOT NULL
GROUP BY match_id, innings
