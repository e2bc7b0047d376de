-- Pairs whose latest event (by event time, then event id) is an add.
WITH d AS (SELECT DISTINCT event_id, user_id, code, action, event_time FROM favourite_events WHERE code IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, code ORDER BY event_time DESC, event_id DESC) AS rn FROM d)
SELECT user_id, code, event_time AS since FROM r WHERE rn = 1 AND action = 'add'
