-- Delivery speed, days against the estimate and late share of delivered orders per customer state.
WITH d AS (
    SELECT c.customer_state,
           date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS to_deliver,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS vs_estimate
    FROM order_headers o JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), s AS (
    SELECT customer_state, count(*) AS orders, CAST(sum(to_deliver) AS HUGEINT) AS a, CAST(sum(vs_estimate) AS HUGEINT) AS v,
           count(*) FILTER (WHERE vs_estimate > 0) AS late
    FROM d GROUP BY 1
)
SELECT customer_state, orders,
       CAST(sign(a) * ((2 * abs(a) * 100 + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_days_to_deliver,
       CAST(sign(v) * ((2 * abs(v) * 100 + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_days_vs_estimate,
       CAST((2 * late * 10000 + orders) // (2 * orders) AS DOUBLE) / 10000 AS late_share
FROM s
ORDER BY orders DESC, customer_state
