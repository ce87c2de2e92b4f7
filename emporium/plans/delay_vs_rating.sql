-- Mean order review score of delivered, reviewed orders by days late.
WITH d AS (
    SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month,
           date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS to_deliver,
           date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS vs_estimate
    FROM order_headers
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), s AS (
    SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY 1
)
SELECT CASE WHEN vs_estimate <= 0 THEN 'on_time' WHEN vs_estimate <= 3 THEN '1-3' WHEN vs_estimate <= 7 THEN '4-7' ELSE '8+' END
           AS bucket,
       count(*) AS reviewed_orders, round(avg(score), 2) AS avg_score
FROM d JOIN s USING (order_id)
GROUP BY 1
ORDER BY 1
