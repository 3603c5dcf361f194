WITH files AS (
    SELECT upload_id, arg_max(file_text, file_id) AS file_text
    FROM upload_files
    WHERE file_path = 'raw/stadiums.json'
    GROUP BY upload_id
), lists AS (
    SELECT upload_id, json_extract(if(json_valid(file_text), file_text, '[]'), '$[*]') AS stadiums
    FROM files
), entries AS (
    SELECT upload_id, generate_subscripts(stadiums, 1)::INT AS entry_no, unnest(stadiums) AS entry
    FROM lists
    WHERE list_bool_and(list_transform(stadiums, lambda s: coalesce(json_type(s), '') = 'OBJECT'))
)
SELECT upload_id, entry_no, entry ->> 'venue' AS venue, entry ->> 'city' AS city,
    entry ->> 'state' AS state, entry ->> 'country' AS country
FROM entries
