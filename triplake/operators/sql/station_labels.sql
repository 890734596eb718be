-- Chart labels for the twelve worst stations.
WITH g AS (
  SELECT current_station_id, min(current_station_name) AS station_name, count(*) AS trips,
         sum(CAST(round(delay_minutes * 100) AS BIGINT)) AS th, count(delay_minutes) AS nh
  FROM silver_trips GROUP BY current_station_id),
r AS (
  SELECT *, CASE WHEN nh > 0 THEN sign(th) * ((2 * abs(th) + nh) // (2 * nh)) / 100.0 END AS avg_delay_minutes FROM g),
k AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_delay_minutes DESC NULLS LAST, current_station_id ASC NULLS LAST) AS INTEGER) AS rank, *
  FROM r)
SELECT rank, coalesce(station_name, current_station_id) AS label, coalesce(avg_delay_minutes, 0.0) AS avg_delay_minutes, trips
FROM k WHERE rank <= 12
