SELECT s.product_id, p.product_name, p.category, p.subcategory,
       CAST(count(DISTINCT s.order_id) AS BIGINT) AS times_ordered,
       CAST(sum(s.quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(s.line_revenue) AS DECIMAL(38,6)) AS total_revenue,
       CAST(sum(s.quantity * p.cost_price) AS DECIMAL(38,6)) AS total_cost,
       CAST(sum(s.discount_percent) AS DOUBLE) / count(s.discount_percent) AS avg_discount_rate
FROM sales_lines s JOIN products p ON s.product_id = p.product_id
GROUP BY s.product_id, p.product_name, p.category, p.subcategory
