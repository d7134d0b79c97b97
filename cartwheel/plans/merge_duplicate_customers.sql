, keyed AS (
    SELECT customer_id, CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) ELSE 'row ' || customer_id END AS person FROM customers
)
SELECT customer_id, min(customer_id) OVER p AS master_customer_id, count(*) OVER p AS accounts
FROM keyed WINDOW p AS (PARTITION BY person)
