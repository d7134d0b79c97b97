, d AS (SELECT order_date, sum(line_revenue) AS rev FROM sales_lines WHERE order_date IS NOT NULL GROUP BY order_date),
m AS (SELECT month(order_date) AS month_of_year, sum(rev) AS s, count(rev) AS n FROM d GROUP BY 1)
SELECT CAST(month_of_year AS INTEGER) AS month_of_year,
       CAST(CAST(sign(s) * ((2 * 100 * abs(CAST(s * 1000000 AS HUGEINT)) + n * 1000000) // (2 * n * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_daily_revenue,
       (CAST(s AS DOUBLE) / n) / (CAST(sum(s) OVER () AS DOUBLE) / sum(n) OVER ()) AS seasonality_index
FROM m
