-- Per seller: item GMV per distinct order.
WITH g AS (SELECT seller_id, sum(price) AS gmv, count(DISTINCT order_id) AS orders FROM order_items GROUP BY 1)
SELECT seller_id, orders,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + orders * 100) // (2 * orders * 100)) AS DOUBLE) / 100 AS gmv_per_order
FROM g
