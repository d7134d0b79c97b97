, x AS (
    SELECT l.order_id, o.customer_id, l.quantity, o.order_status, c.customer_segment, p.category,
           CAST(l.quantity * l.unit_price * (1 - l.discount_percent * 0.01) AS DECIMAL(38,6)) AS revenue
    FROM clean_lines l JOIN current_orders o USING (order_id) JOIN products p USING (product_id) JOIN customers c ON o.customer_id = c.customer_id
),
g AS (
    SELECT order_status, customer_segment, category, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
           sum(quantity) AS units, sum(revenue) AS r, count(revenue) AS n,
           grouping(order_status) AS status_grouping, grouping(customer_segment) AS segment_grouping, grouping(category) AS category_grouping
    FROM x GROUP BY CUBE (order_status, customer_segment, category)
)
SELECT coalesce(order_status, 'ALL STATUSES') AS order_status, coalesce(customer_segment, 'ALL SEGMENTS') AS customer_segment,
       coalesce(category, 'ALL CATEGORIES') AS category, total_orders, unique_customers, CAST(units AS BIGINT) AS total_units_sold,
       CAST(round(r, 2) AS DECIMAL(38,2)) AS total_revenue,
       -- the mean in hundredths, rounded half away from zero in whole numbers
       CASE WHEN n > 0 THEN CAST(sign(r) * ((abs(CAST(r * 1000000 AS HUGEINT)) * 2 + n * 10000) // (2 * n * 10000)) * 0.01 AS DECIMAL(38,2)) END AS avg_order_value,
       CAST(status_grouping AS INTEGER) AS status_grouping, CAST(segment_grouping AS INTEGER) AS segment_grouping,
       CAST(category_grouping AS INTEGER) AS category_grouping
FROM g
