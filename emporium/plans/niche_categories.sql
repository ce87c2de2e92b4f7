-- Categories under 100 orders whose mean order score beats the unweighted mean over categories.
WITH ci AS (
    SELECT i.order_id, i.seller_id, i.price, p.product_category_name, t.product_category_name_english AS category,
           o.order_purchase_timestamp AS ts
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
), s AS (
    SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY 1
), co AS (
    SELECT category, order_id FROM ci GROUP BY 1, 2
), c AS (
    SELECT category, count(*) AS orders, avg(s.score) AS score FROM co LEFT JOIN s USING (order_id) GROUP BY 1
), o AS (
    SELECT category, orders, score, avg(score) OVER () AS overall FROM c
)
SELECT category, orders, round(score, 2) AS avg_score, round(overall, 2) AS overall_avg_score
FROM o
WHERE orders < 100 AND score > overall
ORDER BY category
