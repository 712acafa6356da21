-- Delivery bodies received more than once.
SELECT min(payload_id) AS first_payload_id, CAST(count(*) AS BIGINT) AS copies,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    CAST(count(DISTINCT source) AS INTEGER) AS sources
FROM submission_payloads GROUP BY payload HAVING count(*) > 1
