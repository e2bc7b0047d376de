-- Companies at the table's latest month ranked by YoY, NULL last, ties by code.
WITH metrics AS ({{compute_metrics}}),
snap AS (
  SELECT m.*, s.name_ko FROM metrics m JOIN revenue_store s USING (code, date)
  WHERE date = (SELECT max(date) FROM revenue_store)
)
SELECT CAST(row_number() OVER (ORDER BY yoy DESC NULLS LAST, code) AS INTEGER) AS yoy_rank,
  code, coalesce(name_ko, '') || '(' || code || ')' AS label, yoy, mom,
  CAST(revenue AS DOUBLE) / 1e6 AS revenue_billions, record
FROM snap
