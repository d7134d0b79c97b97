SELECT s.order_id, s.customer_id, c.customer_name, c.customer_segment, s.order_date,
       CAST(sum(s.line_revenue) AS DECIMAL(38,6)) AS order_revenue
FROM sales_lines s JOIN customers c ON s.customer_id = c.customer_id
GROUP BY s.order_id, s.customer_id, c.customer_name, c.customer_segment, s.order_date
