-- The ten companies with the most add events per UTC month, copies counted once.
WITH a AS (
  SELECT DISTINCT strftime(timezone('UTC', event_time), '%Y-%m') AS month, code, event_id
  FROM favourite_events WHERE action = 'add' AND code IS NOT NULL
), c AS (SELECT month, code, count(*) AS adds FROM a GROUP BY month, code),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY adds DESC, code) AS hit_rank FROM c)
SELECT month, CAST(hit_rank AS INTEGER) AS hit_rank, code, adds FROM r WHERE hit_rank <= 10
