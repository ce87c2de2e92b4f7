-- Delivered orders per hour of purchase, all 24 hours.
WITH c AS (
    SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(*) AS n
    FROM order_headers WHERE order_status = 'delivered' GROUP BY 1
), h AS (
    SELECT CAST(range AS INTEGER) AS hour, coalesce(c.n, 0) AS orders
    FROM range(24) LEFT JOIN c ON c.hour = range
)
SELECT hour, CAST(orders AS BIGINT) AS orders,
       CASE WHEN sum(orders) OVER () <> 0
            THEN CAST((2 * orders * 10000 + sum(orders) OVER ()) // (2 * sum(orders) OVER ()) AS DOUBLE) / 10000 END AS share
FROM h
ORDER BY hour
