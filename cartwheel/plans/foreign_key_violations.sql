SELECT DISTINCT 'shop_orders.customer_id' AS relation, order_id AS child_key, customer_id AS missing_value
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION
SELECT DISTINCT 'order_items.order_id', order_item_id, order_id
FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION
SELECT DISTINCT 'order_items.product_id', order_item_id, product_id
FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION
SELECT DISTINCT 'category_hierarchy.parent_category_id', category_id, parent_category_id
FROM category_hierarchy WHERE parent_category_id IS NOT NULL
  AND parent_category_id NOT IN (SELECT category_id FROM category_hierarchy WHERE category_id IS NOT NULL)
