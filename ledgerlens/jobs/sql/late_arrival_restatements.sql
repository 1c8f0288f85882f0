-- How much each day's category revenue changed after it was first shown.
WITH r AS (SELECT CAST(date AS DATE) AS day, category, landed_at, amount_usd FROM fact_sales WHERE date IS NOT NULL),
g AS (SELECT day, category, MIN(landed_at) AS first_landed_at FROM r GROUP BY 1, 2)
SELECT g.day, g.category, g.first_landed_at,
       SUM(r.amount_usd) FILTER (WHERE r.landed_at = g.first_landed_at) AS first_revenue,
       SUM(r.amount_usd) AS final_revenue,
       COUNT(*) FILTER (WHERE r.landed_at > g.first_landed_at) AS late_rows
FROM r JOIN g ON r.day = g.day AND r.category IS NOT DISTINCT FROM g.category
GROUP BY 1, 2, 3
HAVING COUNT(*) FILTER (WHERE r.landed_at > g.first_landed_at) > 0
