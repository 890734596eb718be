-- Punctuality per (operator, train number).
SELECT operator, train_number, count(*) AS trips,
       count(*) FILTER (WHERE delay_status = 'DELAYED') AS delayed,
       ((2 * 10000 * count(*) FILTER (WHERE delay_status = 'DELAYED') + count(*)) // (2 * count(*))) / 100.0 AS delayed_pct,
       CASE WHEN count(delay_minutes) > 0 THEN sign(sum(CAST(round(delay_minutes * 100) AS BIGINT)))
            * ((2 * abs(sum(CAST(round(delay_minutes * 100) AS BIGINT))) + count(delay_minutes)) // (2 * count(delay_minutes))) / 100.0 END AS avg_delay_minutes,
       max(delay_minutes) AS max_delay_minutes
FROM silver_trips WHERE train_number IS NOT NULL GROUP BY operator, train_number
