-- Delivery speed, lateness and mean per-order review score of delivered orders per product category.
WITH pairs AS (
    SELECT DISTINCT i.order_id, t.product_category_name_english AS category
    FROM order_items i
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
), d AS (
    SELECT order_id,
           date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS to_deliver,
           date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS vs_estimate
    FROM order_headers
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), r AS (
    SELECT order_id, sum(review_score) AS score_sum, count(*) AS score_rows FROM order_reviews GROUP BY 1
), g AS (
    SELECT pairs.category, count(*) AS orders, CAST(sum(d.to_deliver) AS HUGEINT) AS a,
           CAST(sum(d.vs_estimate) AS HUGEINT) AS v, count(*) FILTER (WHERE d.vs_estimate > 0) AS late,
           count(r.score_rows) AS reviewed_orders, avg(CAST(r.score_sum AS DOUBLE) / r.score_rows) AS score
    FROM pairs JOIN d USING (order_id) LEFT JOIN r USING (order_id)
    GROUP BY 1
)
SELECT category, orders,
       CAST(sign(a) * ((2 * abs(a) * 100 + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_days_to_deliver,
       CAST(sign(v) * ((2 * abs(v) * 100 + orders) // (2 * orders)) AS DOUBLE) / 100 AS avg_days_vs_estimate,
       CAST((2 * late * 10000 + orders) // (2 * orders) AS DOUBLE) / 10000 AS late_share,
       reviewed_orders, round(score, 2) AS avg_review_score
FROM g
ORDER BY late_share DESC, orders DESC, category
