-- Year-to-date growth, reported only when both years have every month from January.
WITH base AS (
  SELECT code, date, revenue,
         CAST(substr(date, 1, 4) AS INTEGER) AS year,
         CAST(substr(date, 6, 2) AS INTEGER) AS month,
         CAST(substr(date, 1, 4) AS INTEGER) * 12 + CAST(substr(date, 6, 2) AS INTEGER) - 1 AS mi
  FROM revenue_store
), w1 AS (
  SELECT *,
    sum(revenue) OVER (PARTITION BY code, year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    count(*) OVER (PARTITION BY code, year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stored
  FROM base
), w2 AS (
  SELECT *,
    max(cum) OVER (PARTITION BY code ORDER BY mi RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS cum_prev_any,
    max(stored) OVER (PARTITION BY code ORDER BY mi RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS stored_prev
  FROM w1
), w3 AS (
  SELECT *, CASE WHEN stored_prev = month THEN cum_prev_any END AS cum_prev FROM w2
)
SELECT code, date,
  CAST(cum AS DECIMAL(30, 3)) AS cum,
  CAST(cum_prev AS DECIMAL(30, 3)) AS cum_prev,
  CASE WHEN stored = month AND cum_prev <> 0
       THEN (CAST(cum AS DOUBLE) / CAST(cum_prev AS DOUBLE) - 1) * 100 END AS cum_yoy
FROM w3
