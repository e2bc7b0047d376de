-- One row per stored row and problem found.
WITH d AS (SELECT date, code, count(*) AS n FROM revenue_store GROUP BY date, code),
s AS (SELECT r.*, d.n FROM revenue_store r LEFT JOIN d ON r.date IS NOT DISTINCT FROM d.date AND r.code IS NOT DISTINCT FROM d.code)
SELECT date, code, 'duplicate_key' AS problem FROM s WHERE n > 1
UNION ALL SELECT date, code, 'bad_date' FROM s WHERE NOT coalesce(regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])'), false)
UNION ALL SELECT date, code, 'bad_code' FROM s WHERE NOT coalesce(regexp_full_match(code, '[0-9]{4,6}'), false)
UNION ALL SELECT date, code, 'null_revenue' FROM s WHERE revenue IS NULL
