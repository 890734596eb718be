-- Mean run times per route and week, against the nearest earlier week that has one.
WITH r AS (
  SELECT origin_station_id AS o, destination_station_id AS d,
         CAST(date_trunc('week', scheduled_departure AT TIME ZONE 'UTC') AS DATE) AS week_start,
         CAST(floor(epoch(scheduled_arrival)) AS BIGINT) - CAST(floor(epoch(scheduled_departure)) AS BIGINT) AS p,
         CAST(floor(epoch(actual_arrival)) AS BIGINT) - CAST(floor(epoch(actual_departure)) AS BIGINT) AS a
  FROM silver_trips WHERE scheduled_arrival IS NOT NULL AND scheduled_departure IS NOT NULL),
w AS (SELECT o, d, week_start, count(*) AS n, sum(p) AS s, count(a) AS an, sum(a) AS as_ FROM r GROUP BY ALL),
b AS (SELECT w.*,
        (SELECT {'s': v.s, 'n': v.n} FROM w v WHERE v.o IS NOT DISTINCT FROM w.o AND v.d IS NOT DISTINCT FROM w.d AND v.week_start < w.week_start ORDER BY v.week_start DESC LIMIT 1) AS e,
        (SELECT {'s': v.as_, 'n': v.an} FROM w v WHERE v.o IS NOT DISTINCT FROM w.o AND v.d IS NOT DISTINCT FROM w.d AND v.week_start < w.week_start AND v.an > 0 ORDER BY v.week_start DESC LIMIT 1) AS ae
      FROM w)
SELECT o AS origin_station_id, d AS destination_station_id, week_start, n AS trips,
       CASE WHEN (60 * n) > 0 THEN sign(s) * ((200 * abs(s) + (60 * n)) // (2 * (60 * n))) / 100.0 END AS scheduled_minutes, CASE WHEN (60 * n * e.n) > 0 THEN sign((s * e.n - e.s * n)) * ((200 * abs((s * e.n - e.s * n)) + (60 * n * e.n)) // (2 * (60 * n * e.n))) / 100.0 END AS scheduled_drift,
       an AS actual_trips, CASE WHEN (60 * an) > 0 THEN sign(as_) * ((200 * abs(as_) + (60 * an)) // (2 * (60 * an))) / 100.0 END AS actual_minutes, CASE WHEN (60 * an * ae.n) > 0 THEN sign((as_ * ae.n - ae.s * an)) * ((200 * abs((as_ * ae.n - ae.s * an)) + (60 * an * ae.n)) // (2 * (60 * an * ae.n))) / 100.0 END AS actual_drift
FROM b
