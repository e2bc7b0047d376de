-- Sidebar groups: codes per display group, largest first, with group sizes.
WITH c AS ({{classify_sector}}), r AS ({{rank_by_size}}),
g AS (SELECT c.sector_group, c.group_order, c.code, r.size_rank FROM c JOIN r USING (code))
SELECT sector_group, group_order, code,
  CAST(row_number() OVER (PARTITION BY group_order ORDER BY size_rank) AS INTEGER) AS position,
  count(*) OVER (PARTITION BY group_order) AS group_size
FROM g
