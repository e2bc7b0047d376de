-- Display name, label, ticker, direction and signed YoY text from each code's latest row.
WITH metrics AS ({{compute_metrics}}),
last AS (
  SELECT m.code, s.name_ko, s.name_zh, s.market, m.yoy,
         row_number() OVER (PARTITION BY m.code ORDER BY m.date DESC) AS rn
  FROM metrics m JOIN revenue_store s USING (code, date)
), l AS (SELECT *, coalesce(nullif(name_ko, ''), name_zh, '') AS display_name FROM last WHERE rn = 1)
SELECT code, display_name, display_name || '(' || code || ')' AS label,
  code || CASE WHEN market = 'sii' THEN '.TW' ELSE '.TWO' END AS ticker,
  CASE WHEN yoy >= 0 THEN 'up' WHEN yoy < 0 THEN 'down' END AS direction,
  CASE WHEN yoy IS NULL THEN '–' ELSE (CASE WHEN yoy > 0 THEN '+' ELSE '' END) || printf('%.1f', yoy) || '%' END AS yoy_text
FROM l
