-- Correlation across categories (100 or more orders) of mean order score with orders and GMV.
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
    SELECT category, order_id, sum(price) AS gmv FROM ci GROUP BY 1, 2
), c AS (
    SELECT category, count(*) AS orders, CAST(sum(gmv) AS DOUBLE) AS gmv, avg(s.score) AS score
    FROM co LEFT JOIN s USING (order_id) GROUP BY 1
), k AS (
    SELECT * FROM c WHERE orders >= 100 AND score IS NOT NULL
)
SELECT count(*) AS categories,
       round(CASE WHEN count(*) >= 2 AND stddev_samp(score) > 0 AND stddev_samp(orders) > 0
             THEN covar_samp(score, orders) / (stddev_samp(score) * stddev_samp(orders)) END, 4) AS r_orders,
       round(CASE WHEN count(*) >= 2 AND stddev_samp(score) > 0 AND stddev_samp(gmv) > 0
             THEN covar_samp(score, gmv) / (stddev_samp(score) * stddev_samp(gmv)) END, 4) AS r_gmv
FROM k
