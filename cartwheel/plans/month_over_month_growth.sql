, m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(sum(line_revenue) AS DECIMAL(38,6)) AS rev
    FROM sales_lines WHERE order_date IS NOT NULL GROUP BY 1
),
cal AS (
    SELECT CAST(g AS DATE) AS order_month
    FROM (SELECT min(order_month) AS lo, max(order_month) AS hi FROM m), generate_series(lo, hi, INTERVAL 1 MONTH) t(g)
),
x AS (SELECT cal.order_month, coalesce(m.rev, 0) AS rev FROM cal LEFT JOIN m ON cal.order_month = m.order_month),
w AS (SELECT order_month, rev, lag(rev) OVER (ORDER BY order_month) AS prev FROM x)
SELECT order_month, CAST(round(rev, 2) AS DECIMAL(38,2)) AS monthly_revenue,
       CAST(round(prev, 2) AS DECIMAL(38,2)) AS previous_month_revenue,
       CASE WHEN prev <> 0 THEN
         CAST(CAST(sign(rev - prev) * sign(prev) * ((2 * 100 * 100 * abs(CAST((rev - prev) * 1000000 AS HUGEINT)) + abs(CAST(prev * 1000000 AS HUGEINT)))
              // (2 * abs(CAST(prev * 1000000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS growth_pct
FROM w
