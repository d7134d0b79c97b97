, o AS (
    SELECT customer_id, order_date FROM current_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size
FROM (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM o GROUP BY customer_id)
GROUP BY cohort_month
