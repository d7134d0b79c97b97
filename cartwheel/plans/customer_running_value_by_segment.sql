, per_month AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS sales_month, sum(line_revenue) AS revenue
    FROM sales_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
),
cells AS (
    SELECT c.customer_segment, p.sales_month, count(*) AS buying_customers, sum(p.revenue) AS revenue
    FROM per_month p JOIN customers c ON p.customer_id = c.customer_id
    GROUP BY 1, 2
)
SELECT customer_segment, sales_month, CAST(buying_customers AS BIGINT) AS buying_customers,
       CAST(round(revenue, 2) AS DECIMAL(38,2)) AS segment_revenue,
       CAST(round(sum(revenue) OVER (PARTITION BY customer_segment ORDER BY sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2)) AS running_segment_value
FROM cells
