-- Watched company-month revenue from usable API responses, in thousands of NTD,
-- with batch-wide unit detection and the cutoff of 2026-07-09 (2026-05).
WITH w AS ({{watchlist_dimension}}),
p AS (
  SELECT request_id, fetched_at, body AS j FROM api_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.status') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(body, '$.status') AS BIGINT) = 200
    AND json_type(body, '$.data') = 'ARRAY'
), e AS (
  SELECT request_id, fetched_at, unnest(CAST(json_extract(j, '$.data') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(j, '$.data') AS JSON[]), 1) AS pos
  FROM p
), r AS (
  SELECT printf('%04d-%02d', CAST(e ->> 'revenue_year' AS INTEGER), CAST(e ->> 'revenue_month' AS INTEGER)) AS date,
         e ->> 'stock_id' AS code, CAST(e ->> 'revenue' AS DECIMAL(38, 3)) AS revenue, request_id, fetched_at, pos
  FROM e
), kept AS (SELECT * FROM r WHERE code IN (SELECT code FROM w)),
scaled AS (
  SELECT date, code, request_id, fetched_at, pos,
    CASE WHEN (SELECT max(revenue) FROM kept) > 1e10 THEN CAST(revenue / 1000 AS DECIMAL(20, 3))
         ELSE CAST(revenue AS DECIMAL(20, 3)) END AS revenue
  FROM kept
), one AS (
  SELECT *, row_number() OVER (PARTITION BY date, code ORDER BY fetched_at DESC, request_id DESC, pos DESC) AS rn
  FROM scaled WHERE date <= '2026-05'
)
SELECT one.date, one.code, one.revenue, w.name_zh, w.market FROM one JOIN w USING (code) WHERE rn = 1
