SELECT customer_id, min(order_date) AS first_order_date,
       CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
FROM current_orders
WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
