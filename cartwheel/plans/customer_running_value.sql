, o AS (
    SELECT s.order_id, s.customer_id, s.order_date, CAST(sum(s.line_revenue) AS DECIMAL(38,6)) AS order_revenue
    FROM sales_lines s JOIN customers c ON s.customer_id = c.customer_id
    GROUP BY s.order_id, s.customer_id, s.order_date
)
SELECT order_id, customer_id, order_date, order_revenue,
       CAST(sum(order_revenue) OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS running_total_clv,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id) AS INTEGER) AS order_number,
       CAST(count(*) OVER (PARTITION BY customer_id) AS BIGINT) AS total_orders
FROM o
