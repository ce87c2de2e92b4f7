-- Delivered sales per route from seller state to customer state, with freight and delivery days.
WITH o AS (
    SELECT order_id, customer_id,
           date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days
    FROM order_headers
    WHERE order_status = 'delivered'
), per_order AS (
    SELECT i.order_id, s.seller_state, c.customer_state, any_value(o.days) AS days,
           count(*) AS items, sum(i.price) AS gmv, sum(i.freight_value) AS freight
    FROM order_items i
    JOIN o USING (order_id)
    JOIN sellers s USING (seller_id)
    JOIN customers c USING (customer_id)
    GROUP BY 1, 2, 3
), g AS (
    SELECT seller_state, customer_state, count(*) AS orders, sum(items) AS items,
           CAST(sum(gmv) * 100 AS HUGEINT) AS gmv_cents, CAST(sum(freight) * 100 AS HUGEINT) AS freight_cents,
           CAST(sum(days) AS HUGEINT) AS d, count(days) AS dated
    FROM per_order
    GROUP BY 1, 2
)
SELECT seller_state, customer_state, seller_state = customer_state AS same_state, orders, items,
       CAST(gmv_cents AS DOUBLE) / 100 AS gmv, CAST(freight_cents AS DOUBLE) / 100 AS freight,
       CASE WHEN gmv_cents <> 0 THEN
           CAST(sign(freight_cents) * sign(gmv_cents) * ((2 * abs(freight_cents) * 10000 + abs(gmv_cents)) // (2 * abs(gmv_cents))) AS DOUBLE) / 10000
       END AS freight_share,
       CASE WHEN dated > 0 THEN CAST(sign(d) * ((2 * abs(d) * 100 + dated) // (2 * dated)) AS DOUBLE) / 100 END
           AS avg_days_to_deliver
FROM g
ORDER BY orders DESC, seller_state, customer_state
