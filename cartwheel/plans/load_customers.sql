SELECT * FROM customers WHERE customer_id IS NOT NULL
