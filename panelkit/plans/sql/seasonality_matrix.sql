-- Revenue by code and year, one column per calendar month.
WITH p AS (
  SELECT code, CAST(substr(date, 1, 4) AS INTEGER) AS year, CAST(substr(date, 6, 2) AS INTEGER) AS month, revenue
  FROM revenue_store
)
SELECT code, year,
  max(revenue) FILTER (WHERE month = 1) AS m01, max(revenue) FILTER (WHERE month = 2) AS m02,
  max(revenue) FILTER (WHERE month = 3) AS m03, max(revenue) FILTER (WHERE month = 4) AS m04,
  max(revenue) FILTER (WHERE month = 5) AS m05, max(revenue) FILTER (WHERE month = 6) AS m06,
  max(revenue) FILTER (WHERE month = 7) AS m07, max(revenue) FILTER (WHERE month = 8) AS m08,
  max(revenue) FILTER (WHERE month = 9) AS m09, max(revenue) FILTER (WHERE month = 10) AS m10,
  max(revenue) FILTER (WHERE month = 11) AS m11, max(revenue) FILTER (WHERE month = 12) AS m12
FROM p GROUP BY code, year
