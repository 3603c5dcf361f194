-- The pairs whose runs per ball are forecast, with the rate that they had.
SELECT striker, bowler, count(*) AS balls, avg(runs_off_bat) AS actual_rate
FROM raw_deliveries
WHERE season = '2023/24' AND striker <> '' AND bowler <> '' AND runs_off_bat BETWEEN 0 AND 6
GROUP BY striker, bowler
