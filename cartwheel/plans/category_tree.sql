, tree(category_id, category_name, level, full_path) AS (
    SELECT category_id, category_name, 1, category_name
    FROM category_hierarchy WHERE category_id IS NOT NULL AND parent_category_id IS NULL
    UNION ALL
    SELECT c.category_id, c.category_name, t.level + 1, t.full_path || ' > ' || c.category_name
    FROM category_hierarchy c JOIN tree t ON c.parent_category_id = t.category_id
)
SELECT category_id, repeat(' ', 2 * (level - 1)) || category_name AS indented_category_name,
       full_path, CAST(level AS INTEGER) AS level
FROM tree
