-- Holes inside each code's stored series.
WITH m AS (
  SELECT code, CAST(substr(date, 1, 4) AS INTEGER) * 12 + CAST(substr(date, 6, 2) AS INTEGER) - 1 AS mi FROM revenue_store
), l AS (SELECT code, mi, lag(mi) OVER (PARTITION BY code ORDER BY mi) AS prev FROM m)
SELECT code,
  printf('%04d-%02d', (prev + 1) // 12, (prev + 1) % 12 + 1) AS gap_start,
  printf('%04d-%02d', (mi - 1) // 12, (mi - 1) % 12 + 1) AS gap_end,
  CAST(mi - prev - 1 AS INTEGER) AS months
FROM l WHERE mi - prev > 1
