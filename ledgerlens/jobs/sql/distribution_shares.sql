-- Shares and bar lengths of the revenue-by-category distribution.
WITH d AS (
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
sums AS (SELECT category AS member, SUM(amount_usd) AS total FROM win GROUP BY 1),
top AS (SELECT member FROM sums WHERE member IS NOT NULL ORDER BY total DESC NULLS LAST, member ASC LIMIT 5),
labelled AS (
    SELECT CASE WHEN category IN (SELECT member FROM top) THEN category ELSE 'Other' END AS dimension_value,
           amount_usd AS v
    FROM win
)
SELECT dimension_value, SUM(v) AS value FROM labelled
WHERE EXISTS (SELECT 1 FROM top)
GROUP BY 1 ORDER BY value DESC NULLS LAST, dimension_value
),
t AS (SELECT SUM(COALESCE(value, 0)) AS total, MAX(COALESCE(value, 0)) AS top FROM d)
SELECT dimension_value, value,
       100.0 * COALESCE(value, 0) / CASE WHEN total = 0 THEN 1 ELSE total END AS share,
       CASE WHEN top = 0 THEN NULL ELSE 100.0 * COALESCE(value, 0) / top END AS pct_of_max
FROM d, t
