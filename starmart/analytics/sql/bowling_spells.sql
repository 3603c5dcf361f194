WITH overs AS (
    SELECT match_id, innings, bowler, over_no, count(*) FILTER (is_legal) AS legal,
        sum(coalesce(runs_off_bat, 0) + coalesce(wides, 0) + coalesce(noballs, 0)) AS conceded,
        count(*) FILTER (wicket_type IN ${bowler_dismissals}) AS taken,
        over_no - lag(over_no, 1, -9) OVER (PARTITION BY match_id, innings, bowler ORDER BY over_no)
            AS gap
    FROM ${scored_balls}
    WHERE match_id IS NOT NULL AND innings IS NOT NULL AND bowler IS NOT NULL
        AND over_no IS NOT NULL
    GROUP BY match_id, innings, bowler, over_no
), numbered AS (
    SELECT *, count(*) FILTER (gap > 2)
        OVER (PARTITION BY match_id, innings, bowler ORDER BY over_no) AS spell
    FROM overs
)
SELECT match_id, innings, bowler, spell::INT AS spell_no, min(over_no) AS first_over,
    max(over_no) AS last_over, sum(legal)::BIGINT AS legal_balls, sum(conceded) AS runs_conceded,
    count(*) FILTER (legal = 6 AND conceded = 0) AS maidens, sum(taken)::BIGINT AS wickets
FROM numbered
GROUP BY ALL
