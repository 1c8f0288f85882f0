-- Top-5-plus-Other distributions of every dimension and metric.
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
tagged AS (
SELECT 'type' AS dimension, type AS member, date, amount_usd, profit_usd, margin_pct, qty FROM win
    UNION ALL SELECT 'category' AS dimension, category AS member, date, amount_usd, profit_usd, margin_pct, qty FROM win
    UNION ALL SELECT 'currency' AS dimension, currency AS member, date, amount_usd, profit_usd, margin_pct, qty FROM win
    UNION ALL SELECT 'counterparty' AS dimension, counterparty AS member, date, amount_usd, profit_usd, margin_pct, qty FROM win
    UNION ALL SELECT 'groupclient' AS dimension, groupclient AS member, date, amount_usd, profit_usd, margin_pct, qty FROM win
    UNION ALL SELECT 'product_country' AS dimension, product_country AS member, date, amount_usd, profit_usd, margin_pct, qty FROM win
    UNION ALL SELECT 'country_group' AS dimension, country_group AS member, date, amount_usd, profit_usd, margin_pct, qty FROM win
    UNION ALL SELECT 'item_name' AS dimension, item_name AS member, date, amount_usd, profit_usd, margin_pct, qty FROM win
    UNION ALL SELECT 'product_name' AS dimension, product_name AS member, date, amount_usd, profit_usd, margin_pct, qty FROM win
),
long AS (
SELECT dimension, 'revenue' AS metric, member, amount_usd AS v FROM tagged
    UNION ALL SELECT dimension, 'profit' AS metric, member, profit_usd AS v FROM tagged
    UNION ALL SELECT dimension, 'margin' AS metric, member, margin_pct AS v FROM tagged
    UNION ALL SELECT dimension, 'qty' AS metric, member, qty AS v FROM tagged
),
sums AS (SELECT dimension, metric, member, SUM(v) AS total FROM long GROUP BY 1, 2, 3),
ranked AS (
    SELECT dimension, metric, member,
           ROW_NUMBER() OVER (PARTITION BY dimension, metric ORDER BY total DESC NULLS LAST, member) AS rn
    FROM sums WHERE member IS NOT NULL
),
top AS (SELECT dimension, metric, member FROM ranked WHERE rn <= 5),
labelled AS (
    SELECT l.dimension, l.metric, COALESCE(t.member, 'Other') AS dimension_value, l.v
    FROM long l LEFT JOIN top t ON l.dimension = t.dimension AND l.metric = t.metric AND l.member = t.member
)
SELECT dimension, metric, dimension_value, SUM(v) AS value FROM labelled
WHERE (dimension, metric) IN (SELECT dimension, metric FROM top)
GROUP BY 1, 2, 3
