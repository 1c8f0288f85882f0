-- Weekly top-5 category trends of all four metrics.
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
long AS (
    SELECT 'revenue' AS metric, category AS member, date, amount_usd AS v FROM win
    UNION ALL SELECT 'profit' AS metric, category AS member, date, profit_usd AS v FROM win
    UNION ALL SELECT 'margin' AS metric, category AS member, date, margin_pct AS v FROM win
    UNION ALL SELECT 'qty' AS metric, category AS member, date, qty AS v FROM win
),
sums AS (SELECT metric, member, SUM(v) AS total FROM long GROUP BY 1, 2),
ranked AS (
    SELECT metric, member, ROW_NUMBER() OVER (PARTITION BY metric ORDER BY total DESC NULLS LAST, member) AS rn
    FROM sums WHERE member IS NOT NULL
),
top AS (SELECT metric, member FROM ranked WHERE rn <= 5),
series AS (SELECT metric, member AS s FROM top UNION SELECT DISTINCT metric, 'Other' FROM top),
cal AS (SELECT CAST(UNNEST(generate_series(date_trunc('week', w), date_trunc('week', a), INTERVAL 7 DAY)) AS DATE) AS sort_key FROM anchor),
grid AS (SELECT series.metric, cal.sort_key, series.s FROM cal, series),
labelled AS (
    SELECT l.metric, CAST(date_trunc('week', l.date) AS DATE) AS sort_key, COALESCE(t.member, 'Other') AS s, l.v
    FROM long l LEFT JOIN top t ON l.metric = t.metric AND l.member = t.member
),
agg AS (SELECT metric, sort_key, s, SUM(v) AS v FROM labelled GROUP BY 1, 2, 3)
SELECT g.metric, g.sort_key, g.s AS dimension_value, COALESCE(agg.v, 0.0) AS value,
       strftime(g.sort_key, '%d.%m') || '-' || strftime(g.sort_key + 6, '%d.%m') AS time_label
FROM grid g LEFT JOIN agg ON g.metric = agg.metric AND g.sort_key = agg.sort_key AND g.s = agg.s
