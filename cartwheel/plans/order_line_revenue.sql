SELECT order_item_id, order_id, product_id,
       CAST(quantity * unit_price * (1 - discount_percent * 0.01) AS DECIMAL(38,6)) AS line_revenue
FROM clean_lines
