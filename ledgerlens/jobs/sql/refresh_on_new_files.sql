-- The category master table as a refresh at 2025-06-30 00:00 sees it.
WITH present AS (SELECT * FROM fact_sales WHERE landed_at <= TIMESTAMP '2025-06-30 00:00:00'),
anchor AS (
    SELECT CAST(MAX(date) AS DATE) AS a, CAST(CAST(MAX(date) AS DATE) - INTERVAL 6 MONTH AS DATE) AS w FROM present
),
win AS (
    SELECT s.* REPLACE (CAST(s.date AS DATE) AS date) FROM present s, anchor
    WHERE anchor.a IS NULL OR CAST(s.date AS DATE) BETWEEN anchor.w AND anchor.a
)
SELECT category AS name, SUM(amount_usd) AS revenue, SUM(profit_usd) AS profit, AVG(margin_pct) AS margin,
       SUM(qty) AS qty, MAX(anchor.a) AS anchor, MAX(anchor.w) AS window_start
FROM win, anchor GROUP BY 1
