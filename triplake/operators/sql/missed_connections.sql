-- Every pair of an arrival and a departure within the transfer time.
WITH p AS (
  SELECT a.destination_station_id AS station_id, a.actual_arrival AS came, b.actual_departure AS left_
  FROM silver_trips a JOIN silver_trips b
    ON a.destination_station_id = b.origin_station_id AND a.trip_id <> b.trip_id
   AND b.scheduled_departure BETWEEN a.scheduled_arrival + INTERVAL 5 MINUTE AND a.scheduled_arrival + INTERVAL 30 MINUTE),
t AS (SELECT station_id, count(*) AS connections, count(*) FILTER (WHERE came IS NOT NULL AND left_ IS NOT NULL) AS judged,
             count(*) FILTER (WHERE left_ < came) AS missed FROM p GROUP BY station_id)
SELECT *, CASE WHEN judged > 0 THEN ((20000 * missed + judged) // (2 * judged)) / 100.0 END AS missed_pct FROM t
