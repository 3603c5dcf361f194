WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS sha1_hex,
        replace(replace(replace(replace(coalesce(url, ''),
            ' ', '%20'), chr(9), '%09'), chr(13), '%0D'), chr(10), '%0A') AS uri
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Every ten hexadecimal digits make eight digits of base 32.
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 +
            (('0x' || substr(sha1_hex, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) % 32, 1)
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(row_number() OVER equal_payloads = 1, 'response', 'revisit') AS record_type,
    if(row_number() OVER equal_payloads = 1, NULL, min(page_id) OVER equal_payloads) AS refers_to,
    nullif(uri, '') AS uri
FROM captures
WINDOW equal_payloads AS (PARTITION BY payload ORDER BY page_id NULLS LAST, uri)
