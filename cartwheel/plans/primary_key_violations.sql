SELECT 'customers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (customer_id, customer_name, email, registration_date, country, customer_segment)) AS BIGINT) AS distinct_rows
FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'products', product_id, count(*), count(DISTINCT (product_id, product_name, category, subcategory, unit_price, cost_price))
FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'shop_orders', order_id, count(*), count(DISTINCT (order_id, customer_id, order_date, ship_date, order_status, loaded_at))
FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_items', order_item_id, count(*), count(DISTINCT (order_item_id, order_id, product_id, quantity, unit_price, discount_percent))
FROM order_items GROUP BY order_item_id HAVING order_item_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'category_hierarchy', category_id, count(*), count(DISTINCT (category_id, category_name, parent_category_id))
FROM category_hierarchy GROUP BY category_id HAVING category_id IS NULL OR count(*) > 1
