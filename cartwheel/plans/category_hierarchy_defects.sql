, anc(category_id, node, parent, steps) AS (
    SELECT category_id, category_id, parent_category_id, 0 FROM category_hierarchy WHERE category_id IS NOT NULL
    UNION ALL
    SELECT a.category_id, h.category_id, h.parent_category_id, a.steps + 1
    FROM anc a JOIN category_hierarchy h ON a.parent = h.category_id
    WHERE a.steps < (SELECT count(*) FROM category_hierarchy)
),
ends AS (
    SELECT category_id,
           bool_or(parent IS NULL) AS reaches_root,
           bool_or(parent IS NOT NULL AND parent NOT IN (SELECT category_id FROM category_hierarchy WHERE category_id IS NOT NULL)) AS reaches_missing
    FROM anc GROUP BY category_id
)
SELECT category_id, CASE WHEN reaches_missing THEN 'missing_parent' ELSE 'cycle' END AS defect
FROM ends WHERE NOT reaches_root
