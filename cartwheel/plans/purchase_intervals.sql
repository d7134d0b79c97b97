, o AS (
    SELECT co.order_id, co.customer_id, co.order_date
    FROM current_orders co JOIN customers c ON co.customer_id = c.customer_id
    WHERE co.order_status = 'Completed' AND co.order_date IS NOT NULL
)
SELECT order_id, customer_id, order_date,
       CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS INTEGER) AS days_since_last_purchase
FROM o
