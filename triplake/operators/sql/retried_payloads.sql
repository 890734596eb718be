-- Bodies received two or more times (exact text), with their first receipt and spread.
SELECT arg_min(payload_id, (received_at, payload_id)) AS first_payload_id, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received, count(DISTINCT source) AS sources
FROM ingest_requests GROUP BY body HAVING count(*) >= 2
