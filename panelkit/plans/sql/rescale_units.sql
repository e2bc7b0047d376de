-- Revenue and its 3-month mean in billions of NTD (stored amounts are thousands).
WITH metrics AS ({{compute_metrics}})
SELECT code, date, CAST(revenue AS DOUBLE) / 1e6 AS revenue_scaled, ma3 / 1e6 AS ma3_scaled FROM metrics
