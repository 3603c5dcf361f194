WITH kept AS (
    SELECT *, coalesce(runs_off_bat, 0) + coalesce(extras, 0) AS total,
        CASE WHEN ball < 10 THEN 'powerplay' WHEN ball < 40 THEN 'middle' ELSE 'death' END AS phase,
        6 * avg(total) OVER (PARTITION BY phase) AS phase_rate
    FROM raw_deliveries
    WHERE innings IN (1, 2) AND ball >= 0 AND ball < 50
), sides AS (
    SELECT *, batting_team AS team, 'batting' AS side FROM kept
    UNION ALL SELECT *, bowling_team, 'bowling' FROM kept
)
SELECT team, side, phase, count(*) AS balls, sum(total)::BIGINT AS runs,
    count(*) FILTER (total = 0) AS dots,
    count(*) FILTER (wicket_type NOT IN ('', 'retired hurt')) AS wickets,
    6 * avg(total) AS run_rate, any_value(phase_rate) AS overall_rate
FROM sides
WHERE team IS NOT NULL
GROUP BY team, side, phase
