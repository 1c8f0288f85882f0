-- The anchor and window after each drop file lands.
WITH files AS (
    SELECT source_file, MAX(landed_at) AS landed_at, COUNT(*) AS rows, MAX(CAST(date AS DATE)) AS latest
    FROM fact_sales GROUP BY 1
),
a AS (
    SELECT f.source_file, f.landed_at, f.rows,
           (SELECT MAX(g.latest) FROM files g WHERE g.landed_at <= f.landed_at) AS anchor
    FROM files f
)
SELECT source_file, landed_at, rows, anchor, CAST(anchor - INTERVAL 6 MONTH AS DATE) AS window_start FROM a
