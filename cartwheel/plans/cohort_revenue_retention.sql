, o AS (
    SELECT customer_id, order_date FROM current_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
coh AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM o GROUP BY customer_id),
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS activity_month FROM o),
rev AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS activity_month, sum(line_revenue) AS revenue
    FROM sales_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
),
cells AS (
    SELECT coh.cohort_month,
           CAST((year(a.activity_month) * 12 + month(a.activity_month)) - (year(coh.cohort_month) * 12 + month(coh.cohort_month)) AS INTEGER) AS months_since_cohort,
           count(*) AS active_customers,
           sum(r.revenue) AS revenue
    FROM active a
    JOIN coh ON a.customer_id = coh.customer_id
    LEFT JOIN rev r ON r.customer_id = a.customer_id AND r.activity_month = a.activity_month
    GROUP BY 1, 2
),
framed AS (
    SELECT c.*,
           max(CASE WHEN months_since_cohort = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
           max(CASE WHEN months_since_cohort = 0 THEN revenue END) OVER (PARTITION BY cohort_month) AS base_revenue,
           sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since_cohort ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
    FROM cells c
),
scaled AS (
    SELECT *, CAST(revenue * 1000000 AS HUGEINT) * 100 AS n, CAST(base_revenue * 1000000 AS HUGEINT) AS d FROM framed
)
SELECT cohort_month, months_since_cohort, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_customers AS BIGINT) AS active_customers,
       CAST(round(revenue, 2) AS DECIMAL(38,2)) AS cohort_revenue,
       CASE WHEN d <> 0 THEN CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_retention_rate,
       CAST(round(running_revenue, 2) AS DECIMAL(38,2)) AS cumulative_revenue
FROM scaled
