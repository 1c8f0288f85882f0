-- The top-100 drill-down table of every saved view.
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
p AS (
    SELECT preset_id, filters, legend_dimension AS dim, top_n, selected_group,
           CASE metric WHEN 'revenue' THEN 'amount_usd' WHEN 'profit' THEN 'profit_usd'
                       WHEN 'margin' THEN 'margin_pct' WHEN 'qty' THEN 'qty' ELSE metric END AS mcol,
           CASE WHEN date_mode = 'between' AND start_date IS NOT NULL AND end_date IS NOT NULL THEN start_date
                WHEN date_mode = 'after' AND start_date IS NOT NULL THEN start_date
                WHEN date_mode = 'relative' AND relative_value > 0
                     THEN CAST(DATE '2025-08-31' - relative_value * INTERVAL 1 DAY AS DATE) END AS lo,
           CASE WHEN date_mode = 'between' AND start_date IS NOT NULL AND end_date IS NOT NULL THEN end_date
                WHEN date_mode = 'before' AND end_date IS NOT NULL THEN end_date END AS hi
    FROM dashboard_presets
),
m AS (
    SELECT p.preset_id, p.dim, p.top_n, p.selected_group, p.mcol, p.lo, p.hi, w.date, w.item_name,
           w.amount_usd, w.profit_usd, w.margin_pct, w.qty,
           CASE p.dim WHEN 'type' THEN w.type WHEN 'category' THEN w.category WHEN 'currency' THEN w.currency WHEN 'counterparty' THEN w.counterparty WHEN 'groupclient' THEN w.groupclient WHEN 'product_country' THEN w.product_country WHEN 'country_group' THEN w.country_group WHEN 'item_name' THEN w.item_name WHEN 'product_name' THEN w.product_name END AS member,
           CASE p.mcol WHEN 'amount_usd' THEN w.amount_usd WHEN 'profit_usd' THEN w.profit_usd WHEN 'margin_pct' THEN w.margin_pct WHEN 'qty' THEN w.qty END AS v
    FROM p JOIN win w
      ON (p.lo IS NULL OR w.date >= p.lo) AND (p.hi IS NULL OR w.date <= p.hi)
     AND COALESCE(list_bool_and(list_transform(p.filters, lambda f: len(f."values") = 0
             OR COALESCE(list_contains(f."values", CASE f."column" WHEN 'type' THEN w.type WHEN 'category' THEN w.category WHEN 'currency' THEN w.currency WHEN 'counterparty' THEN w.counterparty WHEN 'groupclient' THEN w.groupclient WHEN 'product_country' THEN w.product_country WHEN 'country_group' THEN w.country_group WHEN 'item_name' THEN w.item_name WHEN 'product_name' THEN w.product_name END), false))), true)
),
t AS (
    SELECT preset_id, item_name AS name, SUM(amount_usd) AS revenue, SUM(profit_usd) AS profit,
           AVG(margin_pct) AS margin, SUM(qty) AS qty
    FROM m WHERE selected_group IS NULL OR selected_group = '' OR member = selected_group
    GROUP BY 1, 2
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY preset_id ORDER BY revenue DESC NULLS LAST, name ASC NULLS LAST) AS rn FROM t)
SELECT preset_id, name, revenue, profit, margin, qty FROM r WHERE rn <= 100
