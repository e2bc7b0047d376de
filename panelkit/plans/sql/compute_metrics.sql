-- Growth metrics per stored row, counting rows (not months) within a code.
WITH base AS (
  SELECT code, date, revenue,
         CAST(substr(date, 1, 4) AS INTEGER) AS year,
         CAST(substr(date, 6, 2) AS INTEGER) AS month,
         CAST(substr(date, 1, 4) AS INTEGER) * 12 + CAST(substr(date, 6, 2) AS INTEGER) - 1 AS mi
  FROM revenue_store
), w1 AS (
  SELECT *,
    lag(revenue, 1) OVER (PARTITION BY code ORDER BY date) AS p1,
    lag(revenue, 12) OVER (PARTITION BY code ORDER BY date) AS p12,
    count(revenue) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3,
    sum(revenue) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    count(revenue) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS c12,
    sum(revenue) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12,
    max(revenue) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runmax,
    sum(revenue) OVER (PARTITION BY code, year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM base
), w2 AS (
  SELECT *, CASE WHEN c12 = 12 THEN s12 END AS ttm FROM w1
), w3 AS (
  SELECT *,
    lag(ttm, 12) OVER (PARTITION BY code ORDER BY date) AS ttm12,
    max(cum) OVER (PARTITION BY code ORDER BY mi RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS cum_prev
  FROM w2
)
SELECT code, date, revenue,
  CASE WHEN p1 <> 0 THEN (CAST(revenue AS DOUBLE) / CAST(p1 AS DOUBLE) - 1) * 100 END AS mom,
  CASE WHEN p12 <> 0 THEN (CAST(revenue AS DOUBLE) / CAST(p12 AS DOUBLE) - 1) * 100 END AS yoy,
  CASE WHEN c3 = 3 THEN CAST(s3 AS DOUBLE) / 3.0 END AS ma3,
  CAST(ttm AS DECIMAL(30, 3)) AS ttm,
  CASE WHEN ttm12 <> 0 THEN (CAST(ttm AS DOUBLE) / CAST(ttm12 AS DOUBLE) - 1) * 100 END AS ttm_yoy,
  revenue >= runmax AS record,
  year, month,
  CAST(cum AS DECIMAL(30, 3)) AS cum,
  CAST(cum_prev AS DECIMAL(30, 3)) AS cum_prev,
  CASE WHEN cum_prev <> 0 THEN (CAST(cum AS DOUBLE) / CAST(cum_prev AS DOUBLE) - 1) * 100 END AS cum_yoy
FROM w3
