-- Users currently starring each company, ranked.
WITH f AS ({{current_favourites}}), c AS (SELECT code, count(*) AS users FROM f GROUP BY code)
SELECT code, users, CAST(row_number() OVER (ORDER BY users DESC, code) AS INTEGER) AS popularity_rank FROM c
