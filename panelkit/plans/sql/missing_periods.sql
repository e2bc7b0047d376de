-- Months from 2019-01 to the cutoff of 2026-07-09 (2026-05) with no stored row.
SELECT strftime(d, '%Y-%m') AS date
FROM generate_series(DATE '2019-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(d)
WHERE strftime(d, '%Y-%m') NOT IN (SELECT date FROM revenue_store WHERE date IS NOT NULL)
