, per AS (
    SELECT s.customer_id, count(DISTINCT s.order_id) AS f, sum(s.line_revenue) AS m, max(s.order_date) AS last_d
    FROM sales_lines s JOIN customers c ON s.customer_id = c.customer_id GROUP BY s.customer_id
)
SELECT customer_id,
       CAST(ntile(5) OVER (ORDER BY (DATE '2025-01-01' - last_d) ASC NULLS LAST, customer_id) AS INTEGER) AS recency_score,
       CAST(ntile(5) OVER (ORDER BY f DESC NULLS FIRST, customer_id) AS INTEGER) AS frequency_score,
       CAST(ntile(5) OVER (ORDER BY m DESC NULLS FIRST, customer_id) AS INTEGER) AS monetary_score
FROM per
