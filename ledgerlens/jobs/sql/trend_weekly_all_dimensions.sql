-- Weekly top-5 revenue trends of all nine dimensions.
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
long AS (SELECT dimension, member, date, amount_usd AS v FROM tagged),
sums AS (SELECT dimension, member, SUM(v) AS total FROM long GROUP BY 1, 2),
ranked AS (
    SELECT dimension, member, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY total DESC NULLS LAST, member) AS rn
    FROM sums WHERE member IS NOT NULL
),
top AS (SELECT dimension, member FROM ranked WHERE rn <= 5),
series AS (SELECT dimension, member AS s FROM top UNION SELECT DISTINCT dimension, 'Other' FROM top),
cal AS (SELECT CAST(UNNEST(generate_series(date_trunc('week', w), date_trunc('week', a), INTERVAL 7 DAY)) AS DATE) AS sort_key FROM anchor),
grid AS (SELECT series.dimension, cal.sort_key, series.s FROM cal, series),
labelled AS (
    SELECT l.dimension, CAST(date_trunc('week', l.date) AS DATE) AS sort_key, COALESCE(t.member, 'Other') AS s, l.v
    FROM long l LEFT JOIN top t ON l.dimension = t.dimension AND l.member = t.member
),
agg AS (SELECT dimension, sort_key, s, SUM(v) AS v FROM labelled GROUP BY 1, 2, 3)
SELECT g.dimension, g.sort_key, g.s AS dimension_value, COALESCE(agg.v, 0.0) AS value,
       strftime(g.sort_key, '%d.%m') || '-' || strftime(g.sort_key + 6, '%d.%m') AS time_label
FROM grid g LEFT JOIN agg ON g.dimension = agg.dimension AND g.sort_key = agg.sort_key AND g.s = agg.s
