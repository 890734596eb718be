-- Dead-letter volume per day and reason.
SELECT ingest_date, reason_code, count(*) AS envelopes, count(DISTINCT dlq_key) AS distinct_keys,
       count(*) FILTER (WHERE coalesce(len(errors), 0) >= 2) AS multi_error,
       count(*) FILTER (WHERE reason IS DISTINCT FROM reason_code) AS reason_mismatch
FROM schema_rejects GROUP BY ingest_date, reason_code
