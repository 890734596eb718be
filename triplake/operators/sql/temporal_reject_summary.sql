-- Temporal dead-letter rows, distinct rejects and trips per (reason, event day).
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(substr(event_timestamp, 1, 10), '\d{4}-\d{2}-\d{2}')
                 THEN TRY_CAST(substr(event_timestamp, 1, 10) AS DATE) END AS event_day
  FROM temporal_rejects),
d AS (SELECT reason_human, event_day, trip_id, count(*) AS copies FROM r GROUP BY ALL)
SELECT reason_human, event_day, sum(copies) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM r) x WHERE x.reason_human IS NOT DISTINCT FROM d.reason_human AND x.event_day IS NOT DISTINCT FROM d.event_day) AS distinct_rejects,
       count(DISTINCT trip_id) AS trips
FROM d GROUP BY reason_human, event_day
