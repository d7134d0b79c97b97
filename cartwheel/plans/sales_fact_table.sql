SELECT l.order_item_id, l.order_id, o.order_date, strftime(o.order_date, '%Y-%m') AS order_month, o.order_status, o.customer_id, c.country,
       c.customer_segment, l.product_id, p.category, p.subcategory, l.quantity,
       CAST(l.quantity * l.unit_price * (1 - l.discount_percent * 0.01) AS DECIMAL(38,6)) AS line_revenue,
       CAST(l.quantity * p.cost_price AS DECIMAL(38,2)) AS line_cost
FROM clean_lines l
LEFT JOIN current_orders o ON l.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON l.product_id = p.product_id
