WITH tosses AS (
    SELECT season, venue, lower(toss_decision) AS decision, winner = toss_winner AS won
    FROM ${current_matches}
    WHERE '' NOT IN (season, venue, toss_winner, winner) AND decision IN ('bat', 'field')
)
SELECT season, venue, decision AS toss_decision, count(*) AS match_count,
    count(*) FILTER (won) AS toss_winner_wins, avg(won::INT) AS win_share
FROM tosses
GROUP BY CUBE (season, venue, decision)
HAVING count(*) > 0
