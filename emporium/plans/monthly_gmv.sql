-- Monthly GMV, orders, customer records and average order value of delivered orders.
WITH sales AS (
    SELECT o.order_id, o.customer_id, o.order_purchase_timestamp AS ts, s.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) s USING (order_id)
    WHERE o.order_status = 'delivered'
), m AS (
    SELECT strftime(ts, '%Y-%m') AS month, count(*) AS order_cnt,
           count(DISTINCT customer_id) AS customer_cnt, sum(gmv) AS gmv
    FROM sales GROUP BY 1
)
SELECT month, order_cnt, customer_cnt, CAST(round(gmv, 0) AS DOUBLE) AS gmv,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 10 + order_cnt * 100) // (2 * order_cnt * 100)) AS DOUBLE) / 10
           AS avg_order_value
FROM m
ORDER BY month
