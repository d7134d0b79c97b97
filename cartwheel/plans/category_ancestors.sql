, anc(category_id, ancestor_id, distance, parent) AS (
    SELECT category_id, category_id, 0, parent_category_id FROM category_hierarchy WHERE category_id IS NOT NULL
    UNION ALL
    SELECT a.category_id, h.category_id, a.distance + 1, h.parent_category_id
    FROM anc a JOIN category_hierarchy h ON a.parent = h.category_id
    WHERE a.distance < (SELECT count(*) FROM category_hierarchy)
),
reach AS (SELECT DISTINCT category_id FROM anc WHERE parent IS NULL)
SELECT a.category_id, a.ancestor_id, CAST(a.distance AS INTEGER) AS distance
FROM anc a JOIN reach r ON a.category_id = r.category_id
