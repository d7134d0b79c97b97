, l(table_name, column_name, limit_length, violations, max_length) AS (
    SELECT 'customers', 'customer_name', 100, count(*) FILTER (WHERE length(customer_name) > 100), max(length(customer_name)) FROM customers
    UNION ALL SELECT 'customers', 'email', 100, count(*) FILTER (WHERE length(email) > 100), max(length(email)) FROM customers
    UNION ALL SELECT 'customers', 'country', 50, count(*) FILTER (WHERE length(country) > 50), max(length(country)) FROM customers
    UNION ALL SELECT 'customers', 'customer_segment', 20, count(*) FILTER (WHERE length(customer_segment) > 20), max(length(customer_segment)) FROM customers
    UNION ALL SELECT 'products', 'product_name', 200, count(*) FILTER (WHERE length(product_name) > 200), max(length(product_name)) FROM products
    UNION ALL SELECT 'products', 'category', 50, count(*) FILTER (WHERE length(category) > 50), max(length(category)) FROM products
    UNION ALL SELECT 'products', 'subcategory', 50, count(*) FILTER (WHERE length(subcategory) > 50), max(length(subcategory)) FROM products
    UNION ALL SELECT 'shop_orders', 'order_status', 20, count(*) FILTER (WHERE length(order_status) > 20), max(length(order_status)) FROM shop_orders
    UNION ALL SELECT 'category_hierarchy', 'category_name', 100, count(*) FILTER (WHERE length(category_name) > 100), max(length(category_name)) FROM category_hierarchy
)
SELECT table_name, column_name, CAST(limit_length AS INTEGER) AS limit_length, CAST(violations AS BIGINT) AS violations,
       CAST(max_length AS INTEGER) AS max_length FROM l
