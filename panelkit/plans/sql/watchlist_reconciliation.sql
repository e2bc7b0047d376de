-- Watched codes never stored and stored codes no longer watched.
WITH w AS (SELECT DISTINCT code FROM watchlist),
s AS (SELECT code, count(*) AS stored_months, max(date) AS last_date FROM revenue_store GROUP BY code)
SELECT coalesce(w.code, s.code) AS code, w.code IS NOT NULL AS in_watchlist, s.code IS NOT NULL AS in_store,
  coalesce(s.stored_months, 0) AS stored_months, s.last_date,
  CASE WHEN s.code IS NULL THEN 'never_stored' WHEN w.code IS NULL THEN 'unwatched' ELSE 'ok' END AS status
FROM w FULL OUTER JOIN s ON w.code = s.code
