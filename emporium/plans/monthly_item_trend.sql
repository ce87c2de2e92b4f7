-- Monthly GMV, orders and mean item price over orders of every status.
WITH m AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, sum(i.price) AS gmv,
           count(DISTINCT o.order_id) AS orders, count(*) AS items
    FROM order_headers o JOIN order_items i USING (order_id)
    GROUP BY 1
)
SELECT month, CAST(round(gmv, 2) AS DOUBLE) AS gmv, orders,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + items * 100) // (2 * items * 100)) AS DOUBLE) / 100
           AS avg_item_price
FROM m
ORDER BY month
