, b AS (
    SELECT DISTINCT s.order_id, s.product_id FROM sales_lines s JOIN products p ON s.product_id = p.product_id
),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
per AS (SELECT product_id, count(*) AS k FROM b GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS c
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT a AS product_a, pairs.b AS product_b, CAST(c AS BIGINT) AS pair_orders,
       CAST(c AS DOUBLE) / n.n AS support,
       CAST(c AS DOUBLE) / pa.k AS confidence_a_to_b,
       CAST(c AS DOUBLE) / pb.k AS confidence_b_to_a,
       (CAST(c AS DOUBLE) / n.n) / ((CAST(pa.k AS DOUBLE) / n.n) * (CAST(pb.k AS DOUBLE) / n.n)) AS lift
FROM pairs CROSS JOIN n JOIN per pa ON pa.product_id = pairs.a JOIN per pb ON pb.product_id = pairs.b
