, o AS (
    SELECT order_id, customer_id, order_date FROM current_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
coh AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM o GROUP BY customer_id)
SELECT o.order_id, o.customer_id, coh.cohort_month, CAST(date_trunc('month', o.order_date) AS DATE) AS activity_month,
       CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(coh.cohort_month) * 12 + month(coh.cohort_month)) AS INTEGER) AS months_since_cohort
FROM o JOIN coh ON o.customer_id = coh.customer_id
