-- Trips, rounded average delay and on-time share per operator (null and '' are groups).
SELECT operator, count(*) AS trips,
       CASE WHEN count(delay_minutes) > 0 THEN sign(sum(CAST(round(delay_minutes * 100) AS BIGINT)))
            * ((2 * abs(sum(CAST(round(delay_minutes * 100) AS BIGINT))) + count(delay_minutes)) // (2 * count(delay_minutes))) / 100.0 END AS avg_delay_minutes,
       ((2 * 10000 * count(*) FILTER (WHERE delay_status = 'ON_TIME') + count(*)) // (2 * count(*))) / 100.0 AS on_time_pct
FROM silver_trips GROUP BY operator
