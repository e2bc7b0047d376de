-- Each code's 24 latest rows, newest first.
WITH metrics AS ({{compute_metrics}}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS position FROM metrics)
SELECT code, CAST(position AS INTEGER) AS position, date, revenue, yoy, mom, cum_yoy, ttm, record
FROM ranked WHERE position <= 24
