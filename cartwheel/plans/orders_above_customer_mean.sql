, o AS (
    SELECT s.order_id, s.customer_id, CAST(sum(s.line_revenue) AS DECIMAL(38,6)) AS order_revenue
    FROM sales_lines s JOIN customers c ON s.customer_id = c.customer_id
    GROUP BY s.order_id, s.customer_id
),
m AS (SELECT customer_id, sum(order_revenue) AS s, count(order_revenue) AS n FROM o GROUP BY customer_id)
SELECT o.order_id, o.customer_id, o.order_revenue,
       CAST(CAST(sign(m.s) * ((2 * 100 * abs(CAST(m.s * 1000000 AS HUGEINT)) + m.n * 1000000) // (2 * m.n * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS customer_mean_revenue
FROM o JOIN m ON o.customer_id = m.customer_id
WHERE o.order_revenue * m.n > m.s
