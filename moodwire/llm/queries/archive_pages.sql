WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads),
typed AS (SELECT *, strlen(payload) >= 100 AND page_id != first_id AS is_revisit FROM firsts)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, first_id, NULL) AS refers_to
FROM typed
