-- Silver rows whose status or delayed flag disagrees with the delay at threshold 5.
WITH r AS (
  SELECT trip_id, delay_minutes, delay_status, is_delayed,
         CASE WHEN delay_minutes IS NULL THEN 'UNKNOWN' WHEN delay_minutes > 5 THEN 'DELAYED' ELSE 'ON_TIME' END AS expected_status,
         CASE WHEN delay_minutes IS NULL THEN NULL ELSE delay_minutes > 5 END AS expected_flag
  FROM silver_trips)
SELECT trip_id, delay_minutes, delay_status, is_delayed, expected_status FROM r
WHERE delay_status IS DISTINCT FROM expected_status OR is_delayed IS DISTINCT FROM expected_flag
