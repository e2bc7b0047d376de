-- Whether each code's latest month is the table's latest month, with its last YoY.
WITH metrics AS ({{compute_metrics}}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rn FROM metrics)
SELECT code, date AS last_date, date = (SELECT max(date) FROM revenue_store) AS is_latest, yoy AS last_yoy
FROM ranked WHERE rn = 1
