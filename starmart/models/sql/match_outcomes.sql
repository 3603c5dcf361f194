-- The matches whose winner is forecast, with who won.
SELECT match_number, team1, team2, winner = team1 AS team1_won
FROM ${current_matches}
WHERE season = '2023/24' AND team1 <> team2 AND winner IN (team1, team2)
