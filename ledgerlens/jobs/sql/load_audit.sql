-- Rows each drop file contributes to the window and those left out.
WITH anchor AS (
    SELECT CAST(MAX(date) AS DATE) AS a,
           CAST(CAST(MAX(date) AS DATE) - INTERVAL 6 MONTH AS DATE) AS w
    FROM fact_sales
),
win AS (
    SELECT s.* REPLACE (CAST(s.date AS DATE) AS date)
    FROM fact_sales s, anchor
    WHERE anchor.a IS NULL OR CAST(s.date AS DATE) BETWEEN anchor.w AND anchor.a
)
SELECT source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date IS NULL) AS null_date,
       COUNT(*) FILTER (WHERE CAST(date AS DATE) < anchor.w) AS before_window,
       COUNT(*) FILTER (WHERE anchor.a IS NULL OR CAST(date AS DATE) BETWEEN anchor.w AND anchor.a) AS in_window,
       COUNT(*) FILTER (WHERE (anchor.a IS NULL OR CAST(date AS DATE) BETWEEN anchor.w AND anchor.a) AND amount_usd IS NULL) AS null_amount,
       COUNT(*) FILTER (WHERE (anchor.a IS NULL OR CAST(date AS DATE) BETWEEN anchor.w AND anchor.a) AND profit_usd IS NULL) AS null_profit
FROM fact_sales, anchor GROUP BY 1
