-- Metrics of every stored row, as the stream leaves them.
WITH m AS ({{compute_metrics}})
SELECT code, date, revenue, mom, yoy, ma3, ttm, ttm_yoy, record, cum_yoy FROM m
