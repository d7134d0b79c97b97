, per_order AS (
    SELECT order_id, customer_id, order_date, sum(line_revenue) AS rev
    FROM sales_lines WHERE order_date IS NOT NULL GROUP BY order_id, customer_id, order_date
),
d AS (
    SELECT order_date, count(*) AS orders_count, count(DISTINCT customer_id) AS unique_customers,
           CAST(sum(rev) AS DECIMAL(38,6)) AS rev FROM per_order GROUP BY order_date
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
SELECT order_date, rpad(dayname(order_date), 9, ' ') AS day_of_week,
       CAST(orders_count AS BIGINT) AS orders_count, CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(round(rev, 2) AS DECIMAL(38,2)) AS daily_revenue,
       CAST(CAST(sign(s7) * ((2 * 100 * abs(CAST(s7 * 1000000 AS HUGEINT)) + n7 * 1000000) // (2 * n7 * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS moving_avg_7day,
       CAST(CAST(sign(s30) * ((2 * 100 * abs(CAST(s30 * 1000000 AS HUGEINT)) + n30 * 1000000) // (2 * n30 * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS moving_avg_30day,
       CAST(round(mtd, 2) AS DECIMAL(38,2)) AS month_running_total,
       CASE WHEN l7 <> 0 THEN
         CAST(CAST(sign(round(rev, 2) - l7) * sign(l7) * ((2 * 100 * 100 * abs(CAST((round(rev, 2) - l7) * 1000000 AS HUGEINT)) + abs(CAST(l7 * 1000000 AS HUGEINT)))
              // (2 * abs(CAST(l7 * 1000000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS week_over_week_growth_pct
FROM w
