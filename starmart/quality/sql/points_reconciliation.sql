WITH records AS (
    SELECT p.line_no, count(m.match_number) AS played_found,
        count(*) FILTER (m.winner = p.team) AS won_found
    FROM raw_points AS p
    LEFT JOIN ${current_matches} AS m
        ON p.team IN (m.team1, m.team2) AND m.season = '2023/24' AND m.match_type = 'Group'
    GROUP BY p.line_no
), printed AS (
    SELECT *, list_transform([runs_for, runs_against], lambda total:
        CASE WHEN regexp_full_match(total, '\d{1,9}/\d{1,9}\.[0-5]')
            THEN regexp_split_to_array(total, '[/.]')::BIGINT[] END) AS parts,
        list_transform(parts, lambda n: 6 * n[1] / nullif(6 * n[2] + n[3], 0)) AS rates
    FROM raw_points
)
SELECT line_no, team, played_found, won_found,
    coalesce(played_found = matches_played AND won_found = won, false) AS record_agrees,
    rates[1] AS rate_for, rates[2] AS rate_against,
    abs(rate_for - rate_against - net_run_rate) <= 0.0006 AS rate_agrees
FROM printed JOIN records USING (line_no)
