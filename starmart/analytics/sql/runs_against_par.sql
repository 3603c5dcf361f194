WITH kept AS (
    SELECT *, avg(runs_off_bat) OVER (PARTITION BY venue, floor(ball)) AS par
    FROM raw_deliveries
    WHERE venue IS NOT NULL AND innings IN (1, 2) AND ball >= 0 AND ball < 50
        AND runs_off_bat BETWEEN 0 AND 6
), sides AS (
    SELECT *, striker AS player_name, 'batting' AS side FROM kept
    UNION ALL SELECT *, bowler, 'bowling' FROM kept
)
SELECT player_name, side, count(*) AS balls, sum(runs_off_bat)::BIGINT AS runs,
    sum(par) AS par_runs, 100 * runs / nullif(par_runs, 0) AS par_index
FROM sides
WHERE player_name <> ''
GROUP BY player_name, side
