-- Watched company-months from 2019-01 to 2026-05 without a stored row.
WITH months AS (
  SELECT strftime(d, '%Y-%m') AS date FROM generate_series(DATE '2019-01-01', DATE '2026-05-01', INTERVAL 1 MONTH) t(d)
), wanted AS (SELECT m.date, w.code FROM months m, (SELECT DISTINCT code FROM watchlist) w)
SELECT date, code FROM wanted
EXCEPT ALL
SELECT wanted.date, wanted.code FROM wanted JOIN revenue_store r USING (date, code)
