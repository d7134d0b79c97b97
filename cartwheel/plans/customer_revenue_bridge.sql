, active AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, coalesce(sum(line_revenue), 0) AS r
    FROM sales_lines WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM active), (SELECT max(m) FROM active), INTERVAL 1 MONTH)) AS DATE) AS m),
firsts AS (SELECT customer_id, min(m) AS first FROM active GROUP BY customer_id),
-- every customer who bought in a month or in the one before
pairs AS (
    SELECT months.m, f.first, a.r AS now, b.r AS before
    FROM months JOIN firsts f ON f.first <= months.m
    LEFT JOIN active a ON a.customer_id = f.customer_id AND a.m = months.m
    LEFT JOIN active b ON b.customer_id = f.customer_id AND b.m = months.m - INTERVAL 1 MONTH
)
SELECT m AS order_month, coalesce(sum(before), 0) AS previous_revenue,
       coalesce(sum(now) FILTER (first = m), 0) AS new_revenue,
       coalesce(sum(now) FILTER (first < m AND before IS NULL), 0) AS regained_revenue,
       coalesce(sum(now - before) FILTER (now > before), 0) AS increased_revenue,
       coalesce(sum(before - now) FILTER (now < before), 0) AS decreased_revenue,
       coalesce(sum(before) FILTER (now IS NULL), 0) AS lost_revenue, coalesce(sum(now), 0) AS revenue
FROM pairs GROUP BY m
