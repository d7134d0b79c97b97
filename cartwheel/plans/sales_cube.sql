, x AS (
    SELECT s.order_id, s.customer_id, s.quantity, s.line_revenue, p.category, c.country,
           strftime(s.order_date, '%Y-%m') AS order_month
    FROM sales_lines s JOIN products p ON s.product_id = p.product_id JOIN customers c ON s.customer_id = c.customer_id
),
g AS (
    SELECT category, country, order_month,
           count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
           sum(quantity) AS units, sum(line_revenue) AS rev, count(line_revenue) AS nrev,
           grouping(category) AS cg, grouping(country) AS kg, grouping(order_month) AS mg
    FROM x GROUP BY CUBE (category, country, order_month)
)
SELECT coalesce(category, 'ALL CATEGORIES') AS category, coalesce(country, 'ALL COUNTRIES') AS country,
       coalesce(order_month, 'ALL MONTHS') AS order_month,
       CAST(total_orders AS BIGINT) AS total_orders, CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(units AS BIGINT) AS total_units_sold, CAST(round(rev, 2) AS DECIMAL(38,2)) AS total_revenue,
       CASE WHEN nrev > 0 THEN CAST(CAST(sign(rev) * ((2 * 100 * abs(CAST(rev * 1000000 AS HUGEINT)) + nrev * 1000000) // (2 * nrev * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_order_value,
       CAST(cg AS INTEGER) AS category_grouping, CAST(kg AS INTEGER) AS country_grouping, CAST(mg AS INTEGER) AS month_grouping
FROM g
