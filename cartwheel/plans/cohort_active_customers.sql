, o AS (
    SELECT customer_id, order_date FROM current_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
coh AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM o GROUP BY customer_id),
act AS (
    SELECT coh.cohort_month, o.customer_id,
           CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(coh.cohort_month) * 12 + month(coh.cohort_month)) AS INTEGER) AS months_since_cohort
    FROM o JOIN coh ON o.customer_id = coh.customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT a.cohort_month, a.months_since_cohort, CAST(count(DISTINCT a.customer_id) AS BIGINT) AS active_customers,
       CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM act a JOIN sizes s ON a.cohort_month = s.cohort_month GROUP BY 1, 2
