, o AS (
    SELECT co.order_id, co.customer_id, co.order_date
    FROM current_orders co JOIN customers c ON co.customer_id = c.customer_id
    WHERE co.order_status = 'Completed' AND co.order_date IS NOT NULL
)
SELECT order_id, customer_id, order_date,
       lag(order_date) OVER w AS previous_order_date, lead(order_date) OVER w AS next_order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_sequence
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
