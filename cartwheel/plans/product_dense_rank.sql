, ps AS (
    SELECT s.product_id, p.category, CAST(sum(s.line_revenue) AS DECIMAL(38,6)) AS r
    FROM sales_lines s JOIN products p ON s.product_id = p.product_id
    GROUP BY s.product_id, p.category
)
SELECT product_id, category, r AS total_revenue,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY r DESC NULLS FIRST) AS INTEGER) AS category_dense_rank
FROM ps
