-- Rows, distinct codes, first and last month of the stored panel.
SELECT count(*) AS row_count, count(DISTINCT code) AS codes, min(date) AS first_month, max(date) AS last_month
FROM revenue_store
