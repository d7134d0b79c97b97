, o AS (
    SELECT s.order_id, s.customer_id, CAST(sum(s.line_revenue) AS DECIMAL(38,6)) AS order_revenue
    FROM sales_lines s JOIN customers c ON s.customer_id = c.customer_id
    GROUP BY s.order_id, s.customer_id
)
SELECT order_id, customer_id, order_revenue FROM o
WHERE order_revenue * (SELECT count(order_revenue) FROM o) > (SELECT sum(order_revenue) FROM o)
