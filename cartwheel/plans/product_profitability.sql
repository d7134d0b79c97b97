, ps AS (
    SELECT s.product_id, count(DISTINCT s.order_id) AS n, CAST(sum(s.line_revenue) AS DECIMAL(38,6)) AS r,
           CAST(sum(s.quantity * p.cost_price) AS DECIMAL(38,6)) AS cost
    FROM sales_lines s JOIN products p ON s.product_id = p.product_id GROUP BY s.product_id
)
SELECT product_id, r AS total_revenue, CAST(r - cost AS DECIMAL(38,6)) AS gross_profit,
       CASE WHEN r <> 0 THEN
         CAST(CAST(sign(r - cost) * sign(r) * ((2 * 100 * 100 * abs(CAST((r - cost) * 1000000 AS HUGEINT)) + abs(CAST(r * 1000000 AS HUGEINT)))
              // (2 * abs(CAST(r * 1000000 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS profit_margin_pct,
       CAST(CAST(sign(r) * ((2 * 100 * abs(CAST(r * 1000000 AS HUGEINT)) + n * 1000000) // (2 * n * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS revenue_per_order
FROM ps
