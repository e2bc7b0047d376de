-- Each user's favourites that have stored data, in size order.
WITH f AS ({{current_favourites}}), r AS ({{rank_by_size}})
SELECT f.user_id, f.code, CAST(row_number() OVER (PARTITION BY f.user_id ORDER BY r.size_rank) AS INTEGER) AS position,
  r.size_rank
FROM f JOIN r USING (code)
