WITH sides AS (
    SELECT season, match_number, winner, unnest([team1, team2]) AS team,
        unnest([team2, team1]) AS opponent, coalesce(winner IN (team1, team2), false) AS decided
    FROM ${current_matches}
    WHERE match_type = 'Group' AND season IS NOT NULL AND team1 <> team2
), efforts AS (
    SELECT match_id, batting_team, sum(total) AS runs,
        if(count(*) FILTER (is_wicket) >= 10, 300, count(*) FILTER (is_legal)) AS balls
    FROM ${scored_balls}
    WHERE innings IN (1, 2)
    GROUP BY match_id, batting_team
), records AS (
    SELECT season, team, count(*) FILTER (winner = team) AS won,
        count(*) FILTER (winner = opponent) AS lost, count(*) - won - lost AS undecided,
        2 * won + undecided AS points,
        6 * sum(own.runs) / nullif(sum(own.balls), 0)
            - 6 * sum(other.runs) / nullif(sum(other.balls), 0) AS net_run_rate
    FROM sides
    LEFT JOIN efforts AS own ON decided AND own.match_id = match_number AND own.batting_team = team
    LEFT JOIN efforts AS other
        ON decided AND other.match_id = match_number AND other.batting_team = opponent
    GROUP BY season, team
)
SELECT *, (rank() OVER (PARTITION BY season ORDER BY points DESC))::INT AS place FROM records
