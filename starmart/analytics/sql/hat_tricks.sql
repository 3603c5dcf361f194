WITH balls AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, innings, bowler ORDER BY delivery_id) AS nth
    FROM ${current_balls}
    WHERE match_id IS NOT NULL AND innings IS NOT NULL AND bowler IS NOT NULL
), taken AS (
    SELECT *, nth - row_number() OVER (PARTITION BY match_id, innings, bowler ORDER BY nth) AS run
    FROM balls
    WHERE wicket_type IN ${bowler_dismissals}
)
SELECT min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id, match_id,
    innings, bowler, count(*) AS wickets,
    list(coalesce(player_dismissed, '') ORDER BY delivery_id) AS victims
FROM taken
GROUP BY match_id, innings, bowler, run
HAVING count(*) >= 3
