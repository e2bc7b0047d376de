-- Companies whose latest-month revenue is at or above every earlier stored revenue.
WITH p AS (
  SELECT code, date, revenue,
    max(revenue) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runmax,
    max({'r': revenue, 'd': date}) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM revenue_store
)
SELECT code, date, revenue, prev.r AS previous_high, prev.d AS previous_high_date,
  CASE WHEN prev.r <> 0 THEN (CAST(revenue AS DOUBLE) / CAST(prev.r AS DOUBLE) - 1) * 100 END AS margin_pct
FROM p WHERE date = (SELECT max(date) FROM revenue_store) AND revenue >= runmax
