-- The established batters, with the shares of their balls that gave each number of runs.
SELECT striker AS batter, count(*) AS balls, avg((runs_off_bat = 0)::INT) AS dot_share,
    avg((runs_off_bat = 1)::INT) AS single_share, avg((runs_off_bat = 2)::INT) AS two_share,
    avg((runs_off_bat = 4)::INT) AS four_share, avg((runs_off_bat = 6)::INT) AS six_share
FROM raw_deliveries
WHERE striker <> '' AND runs_off_bat BETWEEN 0 AND 6
GROUP BY striker
HAVING count(*) >= 60
