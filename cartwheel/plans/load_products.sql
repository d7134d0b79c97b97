SELECT * FROM products WHERE product_id IS NOT NULL
