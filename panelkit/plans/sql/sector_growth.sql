-- Revenue per sector group and month; growth over companies that have both months.
WITH rows AS (
    SELECT s.*, c.sector_group, before.revenue AS before
    FROM revenue_store s
    JOIN ({{classify_sector}}) c USING (code)
    LEFT JOIN revenue_store before
      ON before.code = s.code
     AND before.date = strftime(CAST(s.date || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
)
SELECT sector_group, date, count(*) AS companies, CAST(sum(revenue) AS DECIMAL(30, 3)) AS revenue,
       count(before) AS matched,
       CASE WHEN count(before) > 0 AND sum(before) <> 0
            THEN (CAST(sum(revenue) FILTER (before IS NOT NULL) AS DOUBLE) / CAST(sum(before) AS DOUBLE) - 1) * 100 END AS yoy
FROM rows
GROUP BY sector_group, date
