WITH dismissed AS (
    SELECT season, batting_team, bowler, lower(trim(wicket_type, ' ')) AS kind,
        count(bowler) FILTER (kind <> 'run out') OVER (PARTITION BY season, batting_team, bowler)
            AS taken
    FROM raw_deliveries
    WHERE kind NOT IN ('', 'n/a', 'retired hurt')
)
SELECT season, batting_team, count(*) AS dismissals,
    count(*) FILTER (kind IN ('caught', 'caught and bowled')) AS caught,
    count(*) FILTER (kind = 'bowled') AS bowled, count(*) FILTER (kind = 'lbw') AS lbw,
    count(*) FILTER (kind = 'stumped') AS stumped, count(*) FILTER (kind = 'run out') AS run_out,
    dismissals - caught - bowled - lbw - stumped - run_out AS other_kinds,
    first(bowler ORDER BY taken DESC, bowler) FILTER (taken > 0) AS top_bowler
FROM dismissed
GROUP BY season, batting_team
