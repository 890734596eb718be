-- Trips, delayed trips and rounded average delay per (station, operator).
SELECT current_station_id, operator, count(*) AS trips,
       count(*) FILTER (WHERE delay_status = 'DELAYED') AS delayed,
       CASE WHEN count(delay_minutes) > 0 THEN sign(sum(CAST(round(delay_minutes * 100) AS BIGINT)))
            * ((2 * abs(sum(CAST(round(delay_minutes * 100) AS BIGINT))) + count(delay_minutes)) // (2 * count(delay_minutes))) / 100.0 END AS avg_delay_minutes
FROM silver_trips GROUP BY current_station_id, operator
