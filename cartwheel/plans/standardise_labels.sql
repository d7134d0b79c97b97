, declared(column_name, standard_value) AS (
    VALUES ('order_status', 'Completed'), ('order_status', 'Cancelled'), ('order_status', 'Returned'),
           ('customer_segment', 'Premium'), ('customer_segment', 'Standard'), ('customer_segment', 'Basic')
),
stored AS (
    SELECT 'order_status' AS column_name, order_status AS stored_value, count(*) AS row_count FROM current_orders GROUP BY order_status
    UNION ALL SELECT 'customer_segment', customer_segment, count(*) FROM customers GROUP BY customer_segment
)
SELECT s.column_name, stored_value, standard_value, row_count
FROM stored s LEFT JOIN declared d ON s.column_name = d.column_name AND lower(trim(stored_value, ' ')) = lower(standard_value)
