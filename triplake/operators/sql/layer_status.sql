-- Record counts of each layer; all four layers exist.
SELECT 'bronze' AS layer, count(*) AS records, true AS ready FROM bronze_events
UNION ALL SELECT 'schema_dlq', count(*), true FROM schema_rejects
UNION ALL SELECT 'temporal_dlq', count(*), true FROM temporal_rejects
UNION ALL SELECT 'silver', count(*), true FROM silver_trips
