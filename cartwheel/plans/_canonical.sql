-- Canonical inputs shared by every statement: current orders, clean lines, sales lines.
WITH RECURSIVE current_orders AS (
    SELECT order_id, customer_id, order_date, ship_date, order_status, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL
    ) WHERE rn = 1
),
clean_lines AS (
    SELECT d.* FROM (SELECT DISTINCT * FROM order_items) d
    WHERE d.order_item_id IS NOT NULL
      AND d.order_item_id IN (
          SELECT order_item_id FROM (SELECT DISTINCT * FROM order_items)
          GROUP BY order_item_id HAVING count(*) = 1)
),
sales_lines AS (
    SELECT l.*, o.customer_id, o.order_date,
           CAST(l.quantity * l.unit_price * (1 - l.discount_percent * 0.01) AS DECIMAL(38,6)) AS line_revenue
    FROM clean_lines l JOIN current_orders o ON l.order_id = o.order_id
    WHERE o.order_status = 'Completed'
)
