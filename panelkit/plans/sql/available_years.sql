-- Distinct calendar years per code.
SELECT DISTINCT code, CAST(substr(date, 1, 4) AS INTEGER) AS year FROM revenue_store
