WITH appointments AS (
    SELECT *, unnest([umpire1, umpire2, reserve_umpire, match_referee]) AS official,
        unnest(['umpire', 'umpire', 'reserve', 'referee']) AS duty
    FROM ${current_matches}
)
SELECT season, official, count(*) FILTER (duty = 'umpire') AS as_umpire,
    count(*) FILTER (duty = 'reserve') AS as_reserve,
    count(*) FILTER (duty = 'referee') AS as_referee, count(DISTINCT match_number) AS match_count,
    count(DISTINCT venue) AS venue_count,
    count(DISTINCT match_number) FILTER (match_type IN ('Semi Final', 'Final')) AS knockout_matches
FROM appointments
WHERE official NOT IN ('', 'N/A')
GROUP BY season, official
