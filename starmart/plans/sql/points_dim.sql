SELECT try_cast(ranking AS INT) AS ranking, team, try_cast(matches_played AS INT) AS "matches",
    try_cast(won AS INT) AS won, try_cast(lost AS INT) AS lost,
    coalesce(try_cast(tie AS INT), 0) AS tie,
    coalesce(try_cast(no_results AS INT), 0) AS no_results,
    try_cast(points AS INT) AS points, coalesce(net_run_rate, 0)::FLOAT AS net_run_rate,
    runs_for AS "for", runs_against AS against, '2023/24' AS season,
    'S2023-' || try_cast(ranking AS INT) AS season_id
FROM raw_points
