-- The ten customer states with the largest GMV, with orders and share of all GMV.
WITH sales AS (
    SELECT o.order_id, o.customer_id, s.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) s USING (order_id)
    WHERE o.order_status = 'delivered'
), g AS (
    SELECT c.customer_state, sum(s.gmv) AS gmv, count(*) AS orders
    FROM sales s LEFT JOIN customers c USING (customer_id)
    GROUP BY 1
), r AS (
    SELECT customer_state, gmv, orders, sum(gmv) OVER () AS total,
           row_number() OVER (ORDER BY gmv DESC, customer_state ASC NULLS FIRST) AS rk
    FROM g
)
SELECT customer_state, CAST(round(gmv, 2) AS DOUBLE) AS gmv, orders,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 10000 + CAST(total * 100 AS HUGEINT))
           // (2 * CAST(total * 100 AS HUGEINT))) AS DOUBLE) / 10000 AS share
FROM r
WHERE rk <= 10
ORDER BY rk
