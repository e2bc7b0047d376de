-- Exact number of distinct users who ever added each company.
SELECT code, count(DISTINCT user_id) AS reach FROM favourite_events
WHERE action = 'add' AND code IS NOT NULL GROUP BY code
