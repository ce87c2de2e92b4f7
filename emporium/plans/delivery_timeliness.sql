-- Monthly delivery speed, days against the estimate and late share of delivered orders.
WITH d AS (
    SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month,
           date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS to_deliver,
           date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS vs_estimate
    FROM order_headers
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), m AS (
    SELECT month, count(*) AS orders, CAST(sum(to_deliver) AS HUGEINT) AS a, CAST(sum(vs_estimate) AS HUGEINT) AS v,
           count(*) FILTER (WHERE vs_estimate > 0) AS late
    FROM d GROUP BY 1
)
SELECT month, orders,
       CAST(sign(a) * ((2 * abs(a) * 100 + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_days_to_deliver,
       CAST(sign(v) * ((2 * abs(v) * 100 + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_days_vs_estimate,
       CAST((2 * late * 10000 + orders) // (2 * orders) AS DOUBLE) / 10000 AS late_share
FROM m
ORDER BY month
