, versions AS (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL),
marked AS (
    SELECT *, coalesce(
        customer_id IS NOT DISTINCT FROM lag(customer_id) OVER v AND order_date IS NOT DISTINCT FROM lag(order_date) OVER v
        AND ship_date IS NOT DISTINCT FROM lag(ship_date) OVER v AND order_status IS NOT DISTINCT FROM lag(order_status) OVER v
        AND row_number() OVER v > 1, false) AS same
    FROM versions WINDOW v AS (PARTITION BY order_id ORDER BY loaded_at)
)
SELECT order_id, customer_id, order_date, ship_date, order_status, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to
FROM marked WHERE NOT same
