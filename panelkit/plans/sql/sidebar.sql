-- Each user's favourites in size order, then every company once in its sector group.
WITH last AS (
    SELECT code, max_by(coalesce(nullif(name_ko, ''), name_zh), date) AS name FROM revenue_store GROUP BY code
), entries AS (
    SELECT user_id, '★ 즐겨찾기' AS sector_group, 0 AS group_order, position, code,
           count(*) OVER (PARTITION BY user_id) AS group_size
    FROM ({{favourite_entities}})
    UNION ALL
    SELECT NULL, sector_group, group_order, position, code, group_size FROM ({{sector_groups}})
)
SELECT user_id, sector_group, group_order, position, e.code, group_size, name, is_latest, last_yoy
FROM entries e
JOIN last USING (code)
JOIN ({{freshness_flags}}) f USING (code)
