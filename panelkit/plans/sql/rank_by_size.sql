-- Codes by their own latest revenue (half-even to whole numbers), descending, ties by code.
WITH last AS (
  SELECT code, date, revenue, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rn FROM revenue_store
), r AS (
  SELECT code, date AS last_date, CAST(round_even(revenue, 0) AS BIGINT) AS last_revenue FROM last WHERE rn = 1
)
SELECT code, last_date, last_revenue,
  CAST(row_number() OVER (ORDER BY last_revenue DESC, code) AS INTEGER) AS size_rank
FROM r
