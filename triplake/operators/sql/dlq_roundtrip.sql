-- A dead-letter round trip returns exactly the envelopes written.
SELECT dlq_key, ingest_date, reason, rejected_at_stage, reason_code, errors, reasons_human, original_payload
FROM schema_rejects
