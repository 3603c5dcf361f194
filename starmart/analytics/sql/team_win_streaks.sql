WITH results AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_day, match_number) AS nth
    FROM (SELECT *, unnest([team1, team2]) AS team FROM ${current_matches})
    WHERE team1 <> team2 AND winner IN (team1, team2) AND match_day IS NOT NULL
), teams AS (
    SELECT team, count(*) AS decided,
        decided - coalesce(max(nth) FILTER (winner <> team), 0) AS current_streak
    FROM results
    GROUP BY team
), longest AS (
    SELECT team, count(*) AS wins, min(match_day) AS streak_from, max(match_day) AS streak_to
    FROM (
        SELECT *, nth - row_number() OVER (PARTITION BY team ORDER BY nth) AS streak
        FROM results
        WHERE winner = team
    )
    GROUP BY team, streak
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY wins DESC, streak) = 1
)
SELECT team, decided, coalesce(wins, 0) AS longest_streak, streak_from, streak_to, current_streak
FROM teams LEFT JOIN longest USING (team)
