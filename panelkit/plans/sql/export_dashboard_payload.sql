-- Dashboard payload rows: latest attributes and month-ordered rounded metric arrays per code.
WITH metrics AS ({{compute_metrics}}),
m AS (SELECT m.*, s.name_ko, s.name_zh, s.market, s.sector FROM metrics m JOIN revenue_store s USING (code, date)),
attrs AS (
  SELECT code, coalesce(name_ko, '') AS name_ko, coalesce(name_zh, '') AS name_zh,
         coalesce(market, '') AS market, coalesce(sector, '') AS sector
  FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rn FROM m) WHERE rn = 1
), series AS (
  SELECT code,
    list(date ORDER BY date) AS dates,
    list(CAST(round_even(revenue, 0) AS BIGINT) ORDER BY date) AS revenue,
    list(round_even(yoy, 1) + 0.0 ORDER BY date) AS yoy,
    list(round_even(mom, 1) + 0.0 ORDER BY date) AS mom,
    list(CAST(round_even(ma3, 0) AS BIGINT) ORDER BY date) AS ma3,
    list(CAST(round_even(ttm, 0) AS BIGINT) ORDER BY date) AS ttm,
    list(round_even(cum_yoy, 1) + 0.0 ORDER BY date) AS cum_yoy,
    list(record ORDER BY date) AS record
  FROM m GROUP BY code
), sizes AS ({{rank_by_size}})
SELECT a.code, a.name_ko, a.name_zh, a.market, a.sector, s.dates, s.revenue, s.yoy, s.mom, s.ma3, s.ttm,
  s.cum_yoy, s.record, z.size_rank
FROM attrs a JOIN series s USING (code) JOIN sizes z USING (code)
