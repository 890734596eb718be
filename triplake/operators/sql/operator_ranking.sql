-- Named operators ranked by rounded average delay, worst first.
WITH g AS (
  SELECT operator, count(*) AS trips,
         CASE WHEN count(delay_minutes) > 0 THEN sign(sum(CAST(round(delay_minutes * 100) AS BIGINT)))
              * ((2 * abs(sum(CAST(round(delay_minutes * 100) AS BIGINT))) + count(delay_minutes)) // (2 * count(delay_minutes))) / 100.0 END AS avg_delay
  FROM silver_trips WHERE operator IS NOT NULL GROUP BY operator)
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC NULLS LAST, operator ASC) AS INTEGER) AS rank, operator, avg_delay, trips
FROM g
