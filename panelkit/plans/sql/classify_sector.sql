-- Display group of each code's latest stored sector (ordered substring rules).
WITH last AS (
  SELECT code, sector, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rn FROM revenue_store
), g AS (
  SELECT code, sector, coalesce(sector, '') AS s FROM last WHERE rn = 1
)
SELECT code, sector,
  CASE WHEN contains(s, '메모리') AND NOT contains(s, '컨트롤러') THEN '메모리'
       WHEN contains(s, '파운드리') OR contains(s, '화합물') THEN '파운드리'
       WHEN contains(s, '팹리스') OR contains(s, 'IP') OR contains(s, '컨트롤러') THEN '팹리스(비메모리)'
       WHEN contains(s, 'OSAT') THEN '후공정(OSAT)'
       WHEN contains(s, '서버') OR contains(s, 'EMS') OR contains(s, 'ODM') THEN 'AI서버 / EMS'
       ELSE '기타' END AS sector_group,
  CAST(CASE WHEN contains(s, '메모리') AND NOT contains(s, '컨트롤러') THEN 1
       WHEN contains(s, '파운드리') OR contains(s, '화합물') THEN 2
       WHEN contains(s, '팹리스') OR contains(s, 'IP') OR contains(s, '컨트롤러') THEN 3
       WHEN contains(s, 'OSAT') THEN 4
       WHEN contains(s, '서버') OR contains(s, 'EMS') OR contains(s, 'ODM') THEN 5
       ELSE 6 END AS INTEGER) AS group_order
FROM g
