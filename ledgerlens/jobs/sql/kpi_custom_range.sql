-- Headline KPIs for 2025-04-01 to 2025-06-30.
WITH anchor AS (
    SELECT CAST(MAX(date) AS DATE) AS a,
           CAST(CAST(MAX(date) AS DATE) - INTERVAL 6 MONTH AS DATE) AS w
    FROM fact_sales
),
win AS (
    SELECT s.* REPLACE (CAST(s.date AS DATE) AS date)
    FROM fact_sales s, anchor
    WHERE anchor.a IS NULL OR CAST(s.date AS DATE) BETWEEN anchor.w AND anchor.a
),
r AS (SELECT * FROM win WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'),
agg AS (SELECT COALESCE(SUM(amount_usd), 0) AS revenue, COALESCE(SUM(profit_usd), 0) AS profit,
               COALESCE(AVG(margin_pct), 0) AS margin, COALESCE(SUM(qty), 0) AS qty FROM r)
SELECT 'revenue' AS metric, revenue AS value, CAST(NULL AS DOUBLE) AS prev, 0.0 AS growth, 'Custom Selection' AS current_period, CAST(NULL AS VARCHAR) AS prev_period FROM agg
UNION ALL SELECT 'profit', profit, NULL, 0.0, 'Custom Selection', NULL FROM agg
UNION ALL SELECT 'margin', margin, NULL, 0.0, 'Custom Selection', NULL FROM agg
UNION ALL SELECT 'qty', qty, NULL, 0.0, 'Custom Selection', NULL FROM agg
