WITH grounds AS (SELECT match_id, min(venue_id) AS venue_id FROM ${match_dim} GROUP BY match_id)
SELECT p.team, coalesce(g.venue_id, 'UNK01') AS venue_id, s."role", count(*) AS appearances,
    count(DISTINCT s.player_id) AS players, sum(runs_scored)::BIGINT AS runs_scored,
    sum(balls_faced)::BIGINT AS balls_faced, sum(wickets)::BIGINT AS wickets,
    sum(balls_bowled)::BIGINT AS balls_bowled
FROM ${player_stats} AS s
LEFT JOIN ${players_dim} AS p ON p.player_id = s.player_id
LEFT JOIN grounds AS g ON g.match_id = s.match_id
GROUP BY 1, 2, 3
