-- Unsearched option lists of all nine filters.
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
vals AS (SELECT DISTINCT dimension, member AS value FROM tagged WHERE member IS NOT NULL),
ranked AS (SELECT dimension, value, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY value) AS rn FROM vals)
SELECT dimension, value FROM ranked WHERE rn <= 100
