WITH payloads AS (
    SELECT page_id, payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, i, 5))::INTEGER + 1, 1)
        FOR i IN range(1, 161, 5)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
