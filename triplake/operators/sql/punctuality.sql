-- Headline punctuality; averages and shares rounded half away from zero from the exact value.
WITH s AS (SELECT delay_status, delay_minutes, CAST(round(delay_minutes * 100) AS BIGINT) AS h FROM silver_trips),
a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE delay_status = 'DELAYED') AS delayed,
         count(*) FILTER (WHERE delay_status = 'ON_TIME') AS on_time,
         count(*) FILTER (WHERE delay_status = 'UNKNOWN') AS unknown,
         sum(h) AS th, count(h) AS nh, max(delay_minutes) AS mx
  FROM s)
SELECT n AS total_trips, delayed AS delayed_trips, on_time AS on_time_trips, unknown AS unknown_trips,
       CASE WHEN nh > 0 THEN sign(th) * ((2 * abs(th) + nh) // (2 * nh)) / 100.0 END AS avg_delay_minutes,
       mx AS max_delay_minutes,
       CASE WHEN n > 0 THEN ((2 * 10000 * on_time + n) // (2 * n)) / 100.0 END AS on_time_pct
FROM a
