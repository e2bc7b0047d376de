-- One row per event id with a company.
SELECT event_id, user_id, code, action, event_time, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM favourite_events WHERE code IS NOT NULL
) WHERE rn = 1
