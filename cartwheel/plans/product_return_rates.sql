, l AS (
    SELECT l.*, o.order_status = 'Returned' AS back, CAST(l.quantity * l.unit_price * (1 - l.discount_percent * 0.01) AS DECIMAL(38,6)) AS revenue
    FROM clean_lines l JOIN current_orders o USING (order_id) WHERE o.order_status IN ('Completed', 'Returned')
)
SELECT p.product_id, any_value(p.product_name) AS product_name, any_value(p.category) AS category,
       count(DISTINCT order_id) AS delivered_orders, count(DISTINCT order_id) FILTER (back) AS returned_orders,
       -- hundredths of a percent, rounded half up in whole numbers
       CAST(((20000 * count(DISTINCT order_id) FILTER (back) + count(DISTINCT order_id)) // (2 * count(DISTINCT order_id))) * 0.01 AS DECIMAL(5,2)) AS return_rate_pct,
       CAST(coalesce(sum(quantity) FILTER (back), 0) AS BIGINT) AS returned_units,
       CAST(round(coalesce(sum(revenue) FILTER (back), 0), 2) AS DECIMAL(38,2)) AS returned_revenue
FROM l JOIN products p USING (product_id) GROUP BY p.product_id
