, numbered AS (
    SELECT least(row_number() OVER w, 4) AS order_number, order_date, lead(order_date) OVER w AS following
    FROM current_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date < DATE '2025-01-01'
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
),
waits AS (SELECT order_number, coalesce(following, DATE '2025-01-01') - order_date AS days, following IS NOT NULL AS reordered FROM numbered),
steps AS (
    SELECT order_number, days, sum(count(*)) OVER (PARTITION BY order_number ORDER BY days DESC) AS waiting,
           count(*) FILTER (reordered) AS reordered
    FROM waits GROUP BY order_number, days
)
SELECT CAST(order_number AS INTEGER) AS order_number, CAST(days AS INTEGER) AS days, CAST(waiting AS BIGINT) AS waiting, reordered,
       1 - product(1 - reordered / waiting) OVER (PARTITION BY order_number ORDER BY days) AS reorder_share
FROM steps WHERE reordered > 0
