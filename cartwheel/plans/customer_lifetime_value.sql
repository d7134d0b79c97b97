, per_customer AS (
    SELECT s.customer_id, count(DISTINCT s.order_id) AS total_orders, sum(s.line_revenue) AS v
    FROM sales_lines s JOIN customers c ON s.customer_id = c.customer_id
    GROUP BY s.customer_id
)
SELECT p.customer_id, c.customer_name, c.customer_segment, CAST(p.total_orders AS BIGINT) AS total_orders,
       CAST(round(p.v, 2) AS DECIMAL(38,2)) AS lifetime_value,
       CAST(rank() OVER (ORDER BY p.v DESC NULLS FIRST) AS INTEGER) AS clv_rank
FROM per_customer p JOIN customers c ON p.customer_id = c.customer_id
