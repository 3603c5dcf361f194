WITH overs AS (
    SELECT match_id, innings, over_no, sum(total)::BIGINT AS runs,
        count(*) FILTER (is_wicket) AS wickets
    FROM ${scored_balls}
    WHERE match_id IS NOT NULL AND innings IN (1, 2) AND over_no IS NOT NULL
    GROUP BY ALL
)
SELECT o.*, (sum(e.runs) FILTER (e.innings = o.innings))::BIGINT AS total_runs,
    (sum(e.wickets) FILTER (e.innings = o.innings))::BIGINT AS total_wickets,
    (sum(e.runs) FILTER (e.innings = o.innings AND e.over_no >= o.over_no - 4))::BIGINT
        AS last_five_runs,
    (sum(if(e.innings = 2, e.runs, -e.runs)) FILTER (o.innings = 2))::BIGINT AS runs_ahead
FROM overs AS o JOIN overs AS e ON e.match_id = o.match_id AND e.over_no <= o.over_no
GROUP BY ALL
