, revenue AS (
    SELECT order_id, sum(CAST(quantity * unit_price * (1 - discount_percent * 0.01) AS DECIMAL(38,6))) AS revenue
    FROM clean_lines GROUP BY order_id
),
months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM shop_orders WHERE order_date IS NOT NULL),
known AS (  -- per month, the newest version of each order that had arrived when the month closed
    SELECT m.order_month, o.order_id, arg_max(struct_pack(s := o.order_status, d := o.order_date), o.loaded_at) AS v
    FROM months m JOIN shop_orders o ON o.loaded_at < m.order_month + INTERVAL 1 MONTH
    GROUP BY m.order_month, o.order_id
),
closed AS (SELECT order_month, order_id FROM known WHERE v.s = 'Completed' AND date_trunc('month', v.d) = order_month),
now AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_id FROM current_orders
    WHERE order_status = 'Completed' AND order_date IS NOT NULL
),
members AS (
    SELECT coalesce(c.order_month, n.order_month) AS order_month, coalesce(c.order_id, n.order_id) AS order_id,
           c.order_id IS NOT NULL AS was, n.order_id IS NOT NULL AS remains
    FROM closed c FULL JOIN now n ON c.order_month = n.order_month AND c.order_id = n.order_id
)
SELECT order_month,
       count(*) FILTER (was) AS closed_orders, CAST(coalesce(sum(revenue) FILTER (was), 0) AS DECIMAL(38,6)) AS closed_revenue,
       count(*) FILTER (remains AND NOT was) AS added_orders, CAST(coalesce(sum(revenue) FILTER (remains AND NOT was), 0) AS DECIMAL(38,6)) AS added_revenue,
       count(*) FILTER (was AND NOT remains) AS withdrawn_orders, CAST(coalesce(sum(revenue) FILTER (was AND NOT remains), 0) AS DECIMAL(38,6)) AS withdrawn_revenue,
       count(*) FILTER (remains) AS current_orders, CAST(coalesce(sum(revenue) FILTER (remains), 0) AS DECIMAL(38,6)) AS current_revenue
FROM members LEFT JOIN revenue USING (order_id)
GROUP BY order_month
