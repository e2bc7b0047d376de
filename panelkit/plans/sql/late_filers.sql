-- Watched codes with a row in the month before the latest stored month and none in the latest.
WITH latest AS (SELECT max(date) AS d FROM revenue_store),
prev AS (SELECT strftime(CAST(d || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS d FROM latest)
SELECT r.code, r.revenue AS prev_revenue FROM revenue_store r
WHERE r.date = (SELECT d FROM prev)
  AND r.code IN (SELECT code FROM watchlist)
  AND r.code NOT IN (SELECT code FROM revenue_store WHERE date = (SELECT d FROM latest))
