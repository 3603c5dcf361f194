-- The player fact with names in place of ids.
WITH balls AS ${delivery_detail}, batting AS (
    SELECT match_id, striker AS player_name, sum(runs_off_bat) AS runs_scored,
        count(match_id) AS balls_faced, count(*) FILTER (runs_off_bat = 4) AS fours,
        count(*) FILTER (runs_off_bat = 6) AS sixes
    FROM balls
    GROUP BY match_id, striker
), bowling AS (
    SELECT match_id, bowler AS player_name, count(match_id) AS balls_bowled,
        sum(extras) AS extras, sum(runs_off_bat) AS runs_given,
        count(*) FILTER (wicket_type IN ${bowler_dismissals}) AS wickets
    FROM balls
    GROUP BY match_id, bowler
), merged AS (
    SELECT match_id, player_name,
        CASE WHEN balls_bowled IS NULL THEN 'Batsman' WHEN balls_faced IS NULL THEN 'Bowler'
            ELSE 'All-rounder' END AS "role",
        coalesce(runs_scored, 0)::BIGINT AS runs_scored, coalesce(balls_faced, 0) AS balls_faced,
        coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
        coalesce(balls_bowled, 0) AS balls_bowled, coalesce(extras, 0)::BIGINT AS extras,
        coalesce(runs_given, 0)::BIGINT AS runs_given, coalesce(wickets, 0) AS wickets
    FROM batting FULL JOIN bowling USING (match_id, player_name)
)
-- A rate is rounded half up as it prints, not as it is stored in binary.
SELECT *,
    coalesce(round((runs_scored / nullif(balls_faced, 0) * 100)::TEXT::DECIMAL(38, 20), 2), 0)
        ::DOUBLE AS strike_rate,
    coalesce(round((runs_given / (nullif(balls_bowled, 0) / 6))::TEXT::DECIMAL(38, 20), 2), 0)
        ::DOUBLE AS economy_rate
FROM merged
