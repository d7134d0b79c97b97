SELECT s.customer_id, c.customer_name, c.customer_segment, max(s.order_date) AS last_order_date,
       CAST(count(DISTINCT s.order_id) AS BIGINT) AS frequency, CAST(sum(s.line_revenue) AS DECIMAL(38,6)) AS monetary,
       CAST(DATE '2025-01-01' - max(s.order_date) AS INTEGER) AS days_since_last_order
FROM sales_lines s JOIN customers c ON s.customer_id = c.customer_id
GROUP BY s.customer_id, c.customer_name, c.customer_segment
