-- Sales with one spelling for each member, without re-delivered copies and undated rows.
WITH spelt AS (
    SELECT 'type' AS col, type AS value, COUNT(*) AS n FROM fact_sales WHERE type IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'category' AS col, category AS value, COUNT(*) AS n FROM fact_sales WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'currency' AS col, currency AS value, COUNT(*) AS n FROM fact_sales WHERE currency IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'counterparty' AS col, counterparty AS value, COUNT(*) AS n FROM fact_sales WHERE counterparty IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'groupclient' AS col, groupclient AS value, COUNT(*) AS n FROM fact_sales WHERE groupclient IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'product_country' AS col, product_country AS value, COUNT(*) AS n FROM fact_sales WHERE product_country IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'country_group' AS col, country_group AS value, COUNT(*) AS n FROM fact_sales WHERE country_group IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'item_name' AS col, item_name AS value, COUNT(*) AS n FROM fact_sales WHERE item_name IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'product_name' AS col, product_name AS value, COUNT(*) AS n FROM fact_sales WHERE product_name IS NOT NULL GROUP BY ALL
), best AS (
    SELECT DISTINCT ON (col, LOWER(TRIM(value, ' '))) col, LOWER(TRIM(value, ' ')) AS member, value AS spelling
    FROM spelt ORDER BY col, LOWER(TRIM(value, ' ')), n DESC, value
), respelt AS (
    SELECT f.date, b0.spelling AS type, b1.spelling AS category, b2.spelling AS currency, b3.spelling AS counterparty, b4.spelling AS groupclient, b5.spelling AS product_country, b6.spelling AS country_group, b7.spelling AS item_name, b8.spelling AS product_name,
           f.amount_usd, f.profit_usd, f.margin_pct, f.qty, f.source_file, f.landed_at
    FROM fact_sales f
    LEFT JOIN best b0 ON b0.col = 'type' AND b0.member = LOWER(TRIM(f.type, ' '))
    LEFT JOIN best b1 ON b1.col = 'category' AND b1.member = LOWER(TRIM(f.category, ' '))
    LEFT JOIN best b2 ON b2.col = 'currency' AND b2.member = LOWER(TRIM(f.currency, ' '))
    LEFT JOIN best b3 ON b3.col = 'counterparty' AND b3.member = LOWER(TRIM(f.counterparty, ' '))
    LEFT JOIN best b4 ON b4.col = 'groupclient' AND b4.member = LOWER(TRIM(f.groupclient, ' '))
    LEFT JOIN best b5 ON b5.col = 'product_country' AND b5.member = LOWER(TRIM(f.product_country, ' '))
    LEFT JOIN best b6 ON b6.col = 'country_group' AND b6.member = LOWER(TRIM(f.country_group, ' '))
    LEFT JOIN best b7 ON b7.col = 'item_name' AND b7.member = LOWER(TRIM(f.item_name, ' '))
    LEFT JOIN best b8 ON b8.col = 'product_name' AND b8.member = LOWER(TRIM(f.product_name, ' '))
), marked AS (
    SELECT *, MIN(landed_at) OVER (PARTITION BY date, type, category, currency, counterparty, groupclient, product_country, country_group, item_name, product_name,
        amount_usd, profit_usd, margin_pct, qty) AS first_landed FROM respelt
)
SELECT * EXCLUDE (first_landed) FROM marked
WHERE landed_at = first_landed AND date IS NOT NULL AND CAST(date AS DATE) <> DATE '1970-01-01'
