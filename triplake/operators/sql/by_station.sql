-- Stations ranked by rounded average delay (nulls last), then station id; top 20.
WITH g AS (
  SELECT current_station_id,
         min(current_station_name) AS station_name,
         count(*) AS trips,
         sum(CAST(round(delay_minutes * 100) AS BIGINT)) AS th,
         count(delay_minutes) AS nh,
         count(*) FILTER (WHERE delay_status = 'DELAYED') AS delayed
  FROM silver_trips GROUP BY current_station_id),
r AS (
  SELECT current_station_id, station_name, trips, delayed,
         CASE WHEN nh > 0 THEN sign(th) * ((2 * abs(th) + nh) // (2 * nh)) / 100.0 END AS avg_delay_minutes
  FROM g)
SELECT CAST(row_number() OVER (ORDER BY avg_delay_minutes DESC NULLS LAST, current_station_id ASC NULLS LAST) AS INTEGER) AS rank,
       current_station_id, station_name, trips, avg_delay_minutes, delayed
FROM r
QUALIFY rank <= 20
