, s AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM sales_lines WHERE order_date IS NOT NULL),
first AS (SELECT customer_id, min(order_month) AS first_month FROM s GROUP BY customer_id),
months AS (
    SELECT order_month, count(DISTINCT order_id) AS orders, sum(line_revenue) AS revenue,
           sum(line_revenue) FILTER (p.product_id IS NOT NULL) - sum(quantity * cost_price) AS profit,
           count(DISTINCT s.customer_id) AS buyers, count(DISTINCT s.customer_id) FILTER (first_month = order_month) AS new_buyers
    FROM s LEFT JOIN first f ON s.customer_id = f.customer_id LEFT JOIN products p ON s.product_id = p.product_id
    GROUP BY order_month
)
SELECT order_month, orders, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue, CAST(round(profit, 2) AS DECIMAL(38,2)) AS gross_profit,
       -- halves away from zero on whole millionths
       CAST((2 * CAST(revenue * 1000000 AS HUGEINT) + 10000 * orders) // (20000 * orders) * 0.01 AS DECIMAL(38,2)) AS revenue_per_order,
       buyers, new_buyers, buyers - new_buyers AS returning_buyers
FROM months
