WITH rules(domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), places AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), longest AS (
    SELECT host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
        arg_max(verdict, length(domain || prefix)) AS verdict
    FROM places JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN longest USING (host, path)
