-- Sale lines at a hundred times the median unit price of their item or more.
WITH priced AS (
    SELECT *, ABS(amount_usd / qty) AS unit_price FROM fact_sales WHERE item_name IS NOT NULL AND amount_usd <> 0 AND qty <> 0
), judged AS (
    SELECT *, MEDIAN(unit_price) OVER (PARTITION BY item_name) AS usual_price FROM priced
)
SELECT date, counterparty, item_name, amount_usd, qty, source_file, unit_price, usual_price, amount_usd - qty * usual_price AS excess
FROM judged WHERE unit_price >= 100 * usual_price
