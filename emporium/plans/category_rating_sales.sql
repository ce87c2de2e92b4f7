-- Per source category: orders, score, GMV, item price and AOV over item rows paired with every
-- review row of their order; categories with at least 100 orders.
WITH ci AS (
    SELECT i.order_id, i.seller_id, i.price, p.product_category_name, t.product_category_name_english AS category,
           o.order_purchase_timestamp AS ts
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
), j AS (
    SELECT ci.product_category_name, ci.category, ci.order_id, ci.price, r.review_score
    FROM ci JOIN order_reviews r USING (order_id)
), g AS (
    SELECT product_category_name, category AS product_category_name_english, count(DISTINCT order_id) AS order_cnt,
           sum(review_score) AS ss, count(*) AS n, sum(price) AS gmv
    FROM j GROUP BY 1, 2
)
SELECT product_category_name, product_category_name_english, order_cnt,
       CAST(sign(ss) * ((2 * abs(CAST(ss AS HUGEINT)) * 100 + n) // (2 * n)) AS DOUBLE) / 100 AS avg_review_score,
       CAST(round(gmv, 2) AS DOUBLE) AS total_gmv,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + n * 100) // (2 * n * 100)) AS DOUBLE) / 100 AS avg_product_price,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + order_cnt * 100) // (2 * order_cnt * 100)) AS DOUBLE) / 100 AS avg_order_value
FROM g
WHERE order_cnt >= 100
ORDER BY avg_review_score DESC, total_gmv DESC, product_category_name
