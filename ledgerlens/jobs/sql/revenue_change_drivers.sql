-- Change of revenue between the last three months and the three before, per category, split into its causes.
WITH bounds AS (
    SELECT CAST(MAX(date) AS DATE) AS a FROM fact_sales
), win AS (
    SELECT category, item_name, amount_usd AS amount, qty, CAST(date AS DATE) > a - INTERVAL 3 MONTH AS now, COALESCE(amount_usd > 0 AND qty > 0, FALSE) AS sold
    FROM fact_sales, bounds WHERE CAST(date AS DATE) BETWEEN a - INTERVAL 6 MONTH AND a
), items AS (
    SELECT category, item_name,
           SUM(amount) FILTER (WHERE now AND sold) AS r1, SUM(qty) FILTER (WHERE now AND sold) AS q1,
           SUM(amount) FILTER (WHERE NOT now AND sold) AS r0, SUM(qty) FILTER (WHERE NOT now AND sold) AS q0
    FROM win GROUP BY ALL
), sales AS (
    SELECT category,
           COALESCE(SUM((q1 - q0) * r0 / q0), 0) AS volume_effect,
           COALESCE(SUM(r1 - q1 * r0 / q0), 0) AS price_effect,
           COALESCE(SUM(COALESCE(r1, 0) - COALESCE(r0, 0)) FILTER (WHERE q1 IS NULL OR q0 IS NULL), 0) AS assortment_effect
    FROM items GROUP BY ALL
), whole AS (
    SELECT category, COALESCE(SUM(amount) FILTER (WHERE now), 0) AS value, COALESCE(SUM(amount) FILTER (WHERE NOT now), 0) AS prev,
           COALESCE(SUM(amount) FILTER (WHERE now AND NOT sold), 0) - COALESCE(SUM(amount) FILTER (WHERE NOT now AND NOT sold), 0) AS rest_effect
    FROM win GROUP BY ALL
)
SELECT whole.category, value, prev, volume_effect, price_effect, assortment_effect, rest_effect
FROM whole JOIN sales ON whole.category IS NOT DISTINCT FROM sales.category
