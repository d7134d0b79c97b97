, distinct_signups AS (SELECT DISTINCT * FROM customer_signups)
SELECT CAST((SELECT max(customer_id) FROM customers)
            + row_number() OVER (ORDER BY submitted_at, signup_id) AS BIGINT) AS customer_id,
       signup_id, customer_name, email, registration_date, country, customer_segment
FROM distinct_signups
