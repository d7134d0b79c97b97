, d AS (
    SELECT order_date, CAST(sum(line_revenue) AS DECIMAL(38,6)) AS rev FROM sales_lines
    WHERE order_date IS NOT NULL GROUP BY order_date
),
w AS (
    SELECT d.*,
           sum(rev) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
           count(rev) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
           sum(rev) OVER (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
           count(rev) OVER (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
           sum(rev) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd,
           lag(rev, 7) OVER (ORDER BY order_date) AS l7
    FROM d
)
SELECT order_date, rev AS daily_revenue,
       CASE WHEN n7 > 0 THEN CAST(CAST(sign(s7) * ((2 * 100 * abs(CAST(s7 * 1000000 AS HUGEINT)) + n7 * 1000000) // (2 * n7 * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS moving_avg_7day,
       CASE WHEN n30 > 0 THEN CAST(CAST(sign(s30) * ((2 * 100 * abs(CAST(s30 * 1000000 AS HUGEINT)) + n30 * 1000000) // (2 * n30 * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS moving_avg_30day,
       l7 AS revenue_7_rows_ago, CAST(mtd AS DECIMAL(38,6)) AS month_running_total
FROM w
