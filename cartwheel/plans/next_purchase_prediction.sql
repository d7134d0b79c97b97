, o AS (
    SELECT co.order_id, co.customer_id, co.order_date
    FROM current_orders co JOIN customers c ON co.customer_id = c.customer_id
    WHERE co.order_status = 'Completed' AND co.order_date IS NOT NULL
),
g AS (
    SELECT customer_id, order_date,
           CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS HUGEINT) AS gap
    FROM o
),
agg AS (
    SELECT customer_id, count(*) AS total_orders, count(gap) AS n, sum(gap) AS s, sum(gap * gap) AS ss,
           max(order_date) AS last_order_date
    FROM g GROUP BY customer_id HAVING count(*) >= 2
),
st AS (
    SELECT agg.*, CAST((2 * s + n) // (2 * n) AS INTEGER) AS a,
           CASE WHEN n >= 2 THEN (n * ss - s * s) END AS num, CASE WHEN n >= 2 THEN n * (n - 1) END AS den
    FROM agg
),
sd AS (
    SELECT st.*, CAST(round(sqrt(CAST(num AS DOUBLE) / den)) AS BIGINT) AS k0 FROM st
),
sd2 AS (
    SELECT sd.*,
      CASE WHEN num IS NULL THEN NULL
           WHEN den * (2 * (k0 + 1) - 1) * (2 * (k0 + 1) - 1) <= 4 * num THEN k0 + 1
           WHEN k0 <= 0 OR den * (2 * k0 - 1) * (2 * k0 - 1) <= 4 * num THEN k0
           ELSE k0 - 1 END AS sdev
    FROM sd
)
SELECT sd2.customer_id, c.customer_name, CAST(total_orders AS BIGINT) AS total_orders,
       a AS avg_days_between_orders, CAST(sdev AS INTEGER) AS stddev_days_between_orders,
       last_order_date, CAST(last_order_date + a AS DATE) AS predicted_next_order_date,
       CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN (DATE '2025-01-01' - last_order_date) > a + sdev THEN 'Overdue - High Churn Risk'
            WHEN (DATE '2025-01-01' - last_order_date) > a THEN 'Due for Reorder'
            ELSE 'On Track' END AS customer_status
FROM sd2 JOIN customers c ON sd2.customer_id = c.customer_id
