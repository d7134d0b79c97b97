, d AS (SELECT DISTINCT * FROM order_items),
v AS (SELECT order_item_id, count(*) AS n FROM d GROUP BY order_item_id)
SELECT * FROM (
    SELECT d.order_item_id, d.order_id, d.product_id,
           CASE WHEN d.order_item_id IS NULL OR v.n > 1 THEN 'conflicting_key'
                WHEN d.order_id IS NOT NULL AND d.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'orphan_order'
                WHEN d.product_id IS NOT NULL AND d.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'orphan_product'
           END AS reason
    FROM d LEFT JOIN v ON d.order_item_id IS NOT DISTINCT FROM v.order_item_id
) WHERE reason IS NOT NULL
