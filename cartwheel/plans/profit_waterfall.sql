, l AS (
    SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS order_month, p.category, s.quantity, s.unit_price AS charged, p.unit_price AS listed,
           s.discount_percent AS discount, p.cost_price, s.line_revenue,
           s.quantity + s.unit_price + s.discount_percent + p.unit_price + p.cost_price IS NOT NULL AS complete
    FROM sales_lines s JOIN products p USING (product_id) WHERE s.order_date IS NOT NULL
)
SELECT order_month, category, coalesce(sum(quantity * listed) FILTER (complete), 0) AS list_value,
       coalesce(sum(quantity * (listed - charged)) FILTER (complete), 0) AS price_cuts,
       coalesce(sum(quantity * charged * discount * 0.01) FILTER (complete), 0) AS discounts,
       coalesce(sum(line_revenue) FILTER (complete), 0) AS revenue, coalesce(sum(quantity * cost_price) FILTER (complete), 0) AS cost,
       coalesce(sum(line_revenue - quantity * cost_price) FILTER (complete), 0) AS profit, count(*) FILTER (NOT complete) AS incomplete_lines
FROM l GROUP BY order_month, category
