WITH spellings AS (
    SELECT team, player_name, count(*) AS uses,
        translate(lower(nfc_normalize(player_name)), ' .', '') AS form
    FROM ${name_uses}
    WHERE player_name <> '' AND team <> ''
    GROUP BY team, player_name
)
SELECT a.team, a.player_name AS name_a, b.player_name AS name_b,
    (a.form <> b.form)::INT AS distance, a.uses AS uses_a, b.uses AS uses_b
FROM spellings AS a JOIN spellings AS b ON a.team = b.team AND a.player_name < b.player_name
-- One edit: the forms agree before some position, and after it once one or both skip a character.
WHERE list_bool_or(list_transform(generate_series(1, length(a.form) + 1), lambda i:
    left(a.form, i - 1) = left(b.form, i - 1) AND (
        substr(a.form, i + 1) IN (substr(b.form, i), substr(b.form, i + 1))
        OR substr(a.form, i) = substr(b.form, i + 1))))
