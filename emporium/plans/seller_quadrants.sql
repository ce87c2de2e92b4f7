-- GMV-by-score quadrant of every seller with at least ten orders in a category, against peers.
WITH ci AS (
    SELECT i.order_id, i.seller_id, i.price, t.product_category_name_english AS category
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
), sc AS (
    SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY 1
), so AS (
    SELECT category, seller_id, order_id, sum(price) AS gmv FROM ci GROUP BY 1, 2, 3
), s AS (
    SELECT category, seller_id, count(*) AS orders, sum(gmv) AS gmv, avg(sc.score) AS score
    FROM so LEFT JOIN sc USING (order_id) GROUP BY 1, 2
), k AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS peers, sum(gmv) OVER (PARTITION BY category) AS peer_gmv,
           avg(score) OVER (PARTITION BY category) AS peer_score
    FROM s WHERE orders >= 10
)
SELECT category, seller_id, orders, CAST(round(gmv, 2) AS DOUBLE) AS gmv, round(score, 2) AS avg_score,
       CASE WHEN score IS NOT NULL THEN
           (CASE WHEN gmv * peers >= peer_gmv THEN 'high' ELSE 'low' END) || '_gmv_' ||
           (CASE WHEN score >= peer_score THEN 'high' ELSE 'low' END) || '_score' END AS quadrant
FROM k
ORDER BY category, seller_id
