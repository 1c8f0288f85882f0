-- The revenue KPI as shown after each landing day.
WITH f AS (SELECT CAST(landed_at AS DATE) AS l, CAST(date AS DATE) AS d, amount_usd FROM fact_sales),
days AS (SELECT DISTINCT l AS landing_day FROM f),
a AS (SELECT landing_day, (SELECT MAX(d) FROM f WHERE f.l <= days.landing_day) AS anchor FROM days),
p AS (
    SELECT landing_day, anchor, CAST(anchor - INTERVAL 3 MONTH AS DATE) AS s,
           CAST(anchor - INTERVAL 6 MONTH AS DATE) AS w
    FROM a
),
v AS (
    SELECT p.landing_day, p.anchor,
           COALESCE((SELECT SUM(amount_usd) FROM f WHERE f.l <= p.landing_day AND f.d > p.s AND f.d <= p.anchor), 0) AS value,
           COALESCE((SELECT SUM(amount_usd) FROM f WHERE f.l <= p.landing_day AND f.d >= p.w AND f.d <= p.s), 0) AS prev
    FROM p
)
SELECT landing_day, anchor, value, prev,
       CASE WHEN prev = 0 THEN 0.0 ELSE 100.0 * (value - prev) / prev END AS growth
FROM v
