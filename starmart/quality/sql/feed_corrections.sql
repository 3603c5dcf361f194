WITH versions AS (
    SELECT *, coalesce(runs_off_bat, 0) + coalesce(extras, 0) AS runs,
        row_number() OVER (PARTITION BY delivery_id ORDER BY received_at) AS nth,
        (match_id, season, start_date, venue, innings, ball) AS place,
        (batting_team, bowling_team, striker, non_striker, bowler) AS people,
        (runs_off_bat, extras, wides, noballs, byes, legbyes) AS score,
        (wicket_type, player_dismissed) AS wicket
    FROM raw_deliveries
), steps AS (
    SELECT delivery_id, b.nth, b.season, b.venue, b.runs - a.runs AS added,
        a.received_at::DATE AS day_before, b.received_at::DATE AS day_sent,
        a.place IS DISTINCT FROM b.place AS other_place,
        a.people IS DISTINCT FROM b.people AS other_people,
        a.score IS DISTINCT FROM b.score AS other_score,
        a.wicket IS DISTINCT FROM b.wicket AS other_wicket,
        other_place OR other_people OR other_score OR other_wicket AS differs
    FROM versions AS a JOIN versions AS b USING (delivery_id)
    WHERE b.nth = a.nth + 1
), resent AS (
    SELECT last(season ORDER BY nth) AS season, last(venue ORDER BY nth) AS venue,
        count(*) AS repeats, sum(added) AS added, bool_or(differs) AS ever_differs,
        bool_or(other_place) AS other_place, bool_or(other_people) AS other_people,
        bool_or(other_score) AS other_score, bool_or(other_wicket) AS other_wicket,
        max(day_sent) FILTER (differs) - min(day_before) AS days_taken
    FROM steps
    GROUP BY delivery_id
)
SELECT season, venue, count(*) AS resent_balls, sum(repeats)::BIGINT AS surplus_rows,
    count(*) FILTER (ever_differs) AS corrected, count(*) FILTER (other_place) AS moved,
    count(*) FILTER (other_people) AS renamed, count(*) FILTER (other_score) AS rescored,
    count(*) FILTER (other_wicket) AS wicket_changed, sum(added)::BIGINT AS runs_added,
    max(days_taken)::INT AS slowest_correction_days
FROM resent
GROUP BY season, venue
