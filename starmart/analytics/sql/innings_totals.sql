SELECT match_id, innings, min(batting_team) AS batting_team, sum(total)::BIGINT AS runs,
    sum(coalesce(extras, 0))::BIGINT AS extras,
    count(*) FILTER (runs_off_bat IN (4, 6)) AS boundaries, count(*) FILTER (is_wicket) AS wickets,
    count(*) FILTER (is_legal) AS legal_balls,
    (legal_balls // 6) || '.' || (legal_balls % 6) AS overs,
    6 * runs / nullif(legal_balls, 0) AS run_rate
FROM ${scored_balls}
WHERE match_id IS NOT NULL AND innings IS NOT NULL
GROUP BY match_id, innings
