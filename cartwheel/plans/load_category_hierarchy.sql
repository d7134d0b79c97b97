SELECT * FROM category_hierarchy WHERE category_id IS NOT NULL
