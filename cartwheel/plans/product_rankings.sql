, ps AS (
    SELECT s.product_id, p.category, CAST(sum(s.line_revenue) AS DECIMAL(38,6)) AS r
    FROM sales_lines s JOIN products p ON s.product_id = p.product_id
    GROUP BY s.product_id, p.category
),
ordered AS (
    SELECT category, r, row_number() OVER (PARTITION BY category ORDER BY r) AS rn, count(*) OVER (PARTITION BY category) AS n
    FROM ps WHERE r IS NOT NULL
),
med AS (SELECT category, sum(r) AS s2, count(*) AS c FROM ordered WHERE rn IN ((n + 1) // 2, (n + 2) // 2) GROUP BY category),
m AS (SELECT category, CASE WHEN c = 2 THEN CAST(s2 * 0.5 AS DECIMAL(38,7)) ELSE CAST(s2 AS DECIMAL(38,7)) END AS median FROM med)
SELECT ps.product_id, ps.category, ps.r AS total_revenue,
       CAST(rank() OVER (ORDER BY ps.r DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (PARTITION BY ps.category ORDER BY ps.r DESC NULLS FIRST) AS INTEGER) AS category_rank,
       m.median AS category_median_revenue,
       lag(ps.r) OVER (PARTITION BY ps.category ORDER BY ps.r DESC NULLS FIRST, ps.product_id) AS prev_product_revenue,
       lead(ps.r) OVER (PARTITION BY ps.category ORDER BY ps.r DESC NULLS FIRST, ps.product_id) AS next_product_revenue
FROM ps LEFT JOIN m ON ps.category IS NOT DISTINCT FROM m.category
