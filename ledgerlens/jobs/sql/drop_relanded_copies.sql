-- Sales rows of the earliest delivery of each distinct sale.
SELECT * EXCLUDE (first_landed) FROM (
    SELECT *, MIN(landed_at) OVER (PARTITION BY date, type, category, currency, counterparty, groupclient, product_country, country_group, item_name, product_name, amount_usd, profit_usd, margin_pct, qty) AS first_landed FROM fact_sales
) WHERE landed_at = first_landed
