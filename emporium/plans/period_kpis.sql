-- Monthly GMV, orders, distinct buyers and AOV of delivered orders with items.
WITH sales AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp AS ts, s.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) s USING (order_id)
    JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
), p AS (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS period_start, sum(gmv) AS gmv, count(*) AS orders,
           count(DISTINCT customer_unique_id) AS buyers
    FROM sales GROUP BY 1
)
SELECT period_start, CAST(round(gmv, 2) AS DOUBLE) AS gmv, orders, buyers,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + orders * 100) // (2 * orders * 100)) AS DOUBLE) / 100 AS aov
FROM p
ORDER BY period_start
