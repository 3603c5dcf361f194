-- The balls that get a chance of winning, with how the chase ended.
SELECT delivery_id, match_id, coalesce(winner = team2, false) AS chase_won
FROM ${chase_state} JOIN ${current_matches} ON match_number = match_id
WHERE season = '2023/24' AND winner IN (team1, team2)
