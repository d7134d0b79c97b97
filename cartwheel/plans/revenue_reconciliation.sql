, f AS (
    SELECT s.line_revenue, s.order_date,
           s.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS has_c,
           s.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS has_p
    FROM sales_lines s
)
SELECT 'order_line_sales' AS source, CAST(count(*) AS BIGINT) AS lines, CAST(sum(line_revenue) AS DECIMAL(38,6)) AS total_revenue FROM f
UNION ALL SELECT 'customer_lifetime_value', count(*), sum(line_revenue) FROM f WHERE coalesce(has_c, false)
UNION ALL SELECT 'product_performance', count(*), sum(line_revenue) FROM f WHERE coalesce(has_p, false)
UNION ALL SELECT 'daily_sales_trends', count(*), sum(line_revenue) FROM f WHERE order_date IS NOT NULL
UNION ALL SELECT 'sales_cube', count(*), sum(line_revenue) FROM f WHERE coalesce(has_c, false) AND coalesce(has_p, false)
