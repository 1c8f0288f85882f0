-- Top ten items of every category.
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
t AS (
    SELECT category, item_name AS name, SUM(amount_usd) AS revenue, SUM(profit_usd) AS profit,
           AVG(margin_pct) AS margin, SUM(qty) AS qty
    FROM win WHERE category IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, name ASC NULLS LAST) AS rn FROM t
)
SELECT category, name, revenue, profit, margin, qty FROM ranked WHERE rn <= 10
