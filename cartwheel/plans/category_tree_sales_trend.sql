, tree(category_id, category_name, level, full_path, root_name) AS (
    SELECT category_id, category_name, 1, category_name, category_name
    FROM category_hierarchy WHERE category_id IS NOT NULL AND parent_category_id IS NULL
    UNION ALL
    SELECT c.category_id, c.category_name, t.level + 1, t.full_path || ' > ' || c.category_name, t.root_name
    FROM category_hierarchy c JOIN tree t ON c.parent_category_id = t.category_id
),
anc(category_id, ancestor_id, parent) AS (
    SELECT t.category_id, t.category_id, h.parent_category_id
    FROM tree t JOIN category_hierarchy h ON t.category_id = h.category_id
    UNION ALL
    SELECT a.category_id, h.category_id, h.parent_category_id
    FROM anc a JOIN category_hierarchy h ON a.parent = h.category_id
),
mapped AS (
    SELECT t.category_id AS node, CAST(date_trunc('month', s.order_date) AS DATE) AS sales_month, s.line_revenue AS rev
    FROM sales_lines s JOIN products p ON s.product_id = p.product_id
    JOIN tree t ON t.level = 2 AND t.category_name = p.subcategory AND t.root_name = p.category
    WHERE s.order_date IS NOT NULL
),
rolled AS (
    SELECT a.ancestor_id, m.sales_month, coalesce(sum(m.rev), 0) AS rev
    FROM anc a JOIN mapped m ON a.category_id = m.node GROUP BY a.ancestor_id, m.sales_month
),
framed AS (
    SELECT t.category_id, t.full_path, r.sales_month, r.rev,
           (SELECT p.rev FROM rolled p WHERE p.ancestor_id = r.ancestor_id AND p.sales_month = r.sales_month - INTERVAL 1 MONTH) AS prev_rev,
           sum(r.rev) OVER (PARTITION BY t.category_id, t.full_path ORDER BY r.sales_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM rolled r JOIN tree t ON t.category_id = r.ancestor_id
)
SELECT category_id, full_path, sales_month,
       CAST(round(rev, 2) AS DECIMAL(38,2)) AS subtree_revenue,
       CAST(round(coalesce(prev_rev, 0), 2) AS DECIMAL(38,2)) AS previous_month_revenue,
       CAST(round(running, 2) AS DECIMAL(38,2)) AS running_revenue
FROM framed
