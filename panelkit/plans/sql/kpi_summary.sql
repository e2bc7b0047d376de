-- Each code's own latest row with its KPI card values.
WITH metrics AS ({{compute_metrics}}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rn FROM metrics)
SELECT code, date, revenue, yoy, mom, cum_yoy, ttm, ttm_yoy, record FROM ranked WHERE rn = 1
