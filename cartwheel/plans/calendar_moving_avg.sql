, d AS (
    SELECT order_date, CAST(sum(line_revenue) AS DECIMAL(38,6)) AS rev FROM sales_lines
    WHERE order_date IS NOT NULL GROUP BY order_date
),
cal AS (
    SELECT CAST(g AS DATE) AS order_date
    FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM d), generate_series(lo, hi, INTERVAL 1 DAY) t(g)
),
x AS (
    SELECT cal.order_date, CASE WHEN d.order_date IS NULL THEN 0 ELSE d.rev END AS rev FROM cal LEFT JOIN d ON cal.order_date = d.order_date
),
w AS (
    SELECT order_date, rev,
           sum(rev) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
           count(rev) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
           sum(rev) OVER (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
           count(rev) OVER (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30
    FROM x
)
SELECT order_date, CAST(round(rev, 2) AS DECIMAL(38,2)) AS daily_revenue,
       CAST(CAST(sign(s7) * ((2 * 100 * abs(CAST(s7 * 1000000 AS HUGEINT)) + n7 * 1000000) // (2 * n7 * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS moving_avg_7day,
       CAST(CAST(sign(s30) * ((2 * 100 * abs(CAST(s30 * 1000000 AS HUGEINT)) + n30 * 1000000) // (2 * n30 * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS moving_avg_30day
FROM w
