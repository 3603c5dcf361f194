-- The rows of the enclosing statement's `entries`, with defaults and an id within their list.
WITH filled AS (
    SELECT list_id, entry_no, origin, coalesce(venue, '') AS venue, coalesce(city, '') AS city,
        coalesce(state, 'Unknown') AS state, coalesce(country, 'India') AS country
    FROM entries
), coded AS (
    SELECT *,
        array_to_string(regexp_extract_all(upper(state), '([^\s\pZ])[^\s\pZ]*', 1), '') AS initials,
        if(length(initials) >= 2, initials, upper(state)[1:2]) AS code
    FROM filled
)
SELECT list_id, entry_no, origin,
    code || printf('%02d', row_number() OVER (PARTITION BY list_id, code ORDER BY entry_no))
        AS venue_id,
    venue, city, state, country
FROM coded
