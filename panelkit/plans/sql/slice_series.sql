-- Chart slice from 2024-01; a code with nothing that late keeps its whole history.
WITH metrics AS ({{compute_metrics}}),
m AS (SELECT *, max(date) OVER (PARTITION BY code) AS last FROM metrics)
SELECT code, date, revenue, yoy, ma3, record FROM m WHERE date >= '2024-01' OR last < '2024-01'
