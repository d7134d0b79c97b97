, per AS (
    SELECT s.customer_id, count(DISTINCT s.order_id) AS f, sum(s.line_revenue) AS m, max(s.order_date) AS last_d
    FROM sales_lines s JOIN customers c ON s.customer_id = c.customer_id GROUP BY s.customer_id
),
sc AS (
    SELECT per.*, CAST(DATE '2025-01-01' - last_d AS INTEGER) AS days,
           ntile(5) OVER (ORDER BY (DATE '2025-01-01' - last_d) DESC NULLS FIRST, customer_id) AS r_s,
           ntile(5) OVER (ORDER BY f ASC NULLS LAST, customer_id) AS f_s,
           ntile(5) OVER (ORDER BY m ASC NULLS LAST, customer_id) AS m_s
    FROM per
)
SELECT sc.customer_id, c.customer_name, c.customer_segment AS original_segment,
       CASE WHEN r_s >= 4 AND f_s >= 4 AND m_s >= 4 THEN 'Champions'
            WHEN r_s >= 3 AND f_s >= 3 AND m_s >= 3 THEN 'Loyal Customers'
            WHEN r_s >= 4 AND f_s <= 2 THEN 'New Customers'
            WHEN r_s <= 2 AND f_s >= 3 AND m_s >= 3 THEN 'At Risk'
            WHEN r_s <= 2 AND f_s <= 2 THEN 'Lost Customers'
            WHEN m_s >= 4 THEN 'Big Spenders'
            ELSE 'Potential Loyalists' END AS rfm_calculated_segment,
       CAST(f AS BIGINT) AS total_orders, CAST(round(m, 2) AS DECIMAL(38,2)) AS total_spent,
       days AS days_since_last_order,
       CAST(r_s AS INTEGER) AS recency_score, CAST(f_s AS INTEGER) AS frequency_score, CAST(m_s AS INTEGER) AS monetary_score,
       CAST(r_s + f_s + m_s AS INTEGER) AS rfm_total_score
FROM sc JOIN customers c ON sc.customer_id = c.customer_id
