-- Orders per status exactly as stored, with shares of all orders.
WITH s AS (SELECT order_status, count(*) AS orders FROM order_headers GROUP BY 1)
SELECT order_status, orders,
       CAST((2 * orders * 10000 + sum(orders) OVER ()) // (2 * sum(orders) OVER ()) AS DOUBLE) / 10000 AS share
FROM s
ORDER BY orders DESC, order_status
