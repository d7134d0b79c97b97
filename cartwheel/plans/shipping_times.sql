, o AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, c.country, CAST(ship_date - order_date AS INTEGER) AS days
    FROM current_orders LEFT JOIN customers c USING (customer_id)
    WHERE order_date IS NOT NULL AND order_status IS DISTINCT FROM 'Cancelled'
)
SELECT order_month, country, count(*) AS orders, count(*) FILTER (days >= 0) AS shipped_orders,
       count(*) FILTER (days IS NULL) AS unshipped_orders, count(*) FILTER (days < 0) AS faulty_orders,
       median(days) FILTER (days >= 0) AS median_days,
       -- the day of the order at nine tenths of all shipped ones, rounded up
       (list_sort(list(days) FILTER (days >= 0)))[CAST((9 * count(*) FILTER (days >= 0) + 9) // 10 AS BIGINT)] AS days_for_90_pct
FROM o GROUP BY order_month, country
