, monthly AS (
    SELECT p.category, CAST(date_trunc('month', s.order_date) AS DATE) AS month, sum(s.line_revenue) AS y
    FROM sales_lines s JOIN products p ON s.product_id = p.product_id
    WHERE s.order_date IS NOT NULL GROUP BY 1, 2
),
last AS (SELECT max(month) AS hi FROM monthly),
series AS (
    SELECT f.category, CAST(g AS DATE) AS month
    FROM (SELECT category, min(month) AS lo FROM monthly GROUP BY category) f, last,
         generate_series(f.lo, last.hi, INTERVAL 1 MONTH) t(g)
),
filled AS (
    SELECT s.category, (year(s.month) - 2021) * 12 + month(s.month) - 1 AS t, coalesce(m.y, 0) AS y
    FROM series s LEFT JOIN monthly m ON s.category IS NOT DISTINCT FROM m.category AND s.month = m.month
),
fit AS (
    SELECT category, count(*) AS n, sum(t) AS st, sum(t * t) AS stt, sum(y) AS sy, sum(t * y) AS sty FROM filled GROUP BY category
),
coef AS (
    SELECT category, n, st, sy,
           CASE WHEN n * stt - st * st <> 0
                THEN CAST(n * sty - st * sy AS DOUBLE) / CAST(n * stt - st * st AS DOUBLE) ELSE 0.0 END AS b
    FROM fit
)
SELECT c.category, CAST(last.hi + INTERVAL (k) MONTH AS DATE) AS forecast_month,
       (CAST(c.sy AS DOUBLE) - c.b * c.st) / c.n + c.b * ((year(last.hi) - 2021) * 12 + month(last.hi) - 1 + k) AS forecast_revenue,
       c.b AS slope_per_month
FROM coef c, last, range(1, 4) r(k)
