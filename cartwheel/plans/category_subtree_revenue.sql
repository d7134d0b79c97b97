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
pr AS (SELECT product_id, sum(line_revenue) AS rev FROM sales_lines GROUP BY product_id),
mapped AS (
    SELECT t.category_id AS node, pr.rev
    FROM pr JOIN products p ON pr.product_id = p.product_id
    JOIN tree t ON t.level = 2 AND t.category_name = p.subcategory AND t.root_name = p.category
),
rolled AS (SELECT a.ancestor_id, sum(m.rev) AS rev FROM anc a JOIN mapped m ON a.category_id = m.node GROUP BY a.ancestor_id)
SELECT t.category_id, t.full_path, CAST(round(coalesce(r.rev, 0), 2) AS DECIMAL(38,2)) AS subtree_revenue
FROM tree t LEFT JOIN rolled r ON t.category_id = r.ancestor_id
