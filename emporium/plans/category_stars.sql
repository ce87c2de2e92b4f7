-- Categories whose orders, AOV and GMV all reach the medians across categories.
WITH ci AS (
    SELECT i.order_id, i.seller_id, i.price, p.product_category_name, t.product_category_name_english AS category,
           o.order_purchase_timestamp AS ts
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
), c AS (
    SELECT category, count(DISTINCT order_id) AS orders, sum(price) AS gmv FROM ci GROUP BY 1
), m AS (
    SELECT median(orders) AS mo, median(CAST(gmv AS DOUBLE) / orders) AS ma, median(CAST(gmv AS DOUBLE)) AS mg FROM c
)
SELECT category, orders,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + orders * 100) // (2 * orders * 100)) AS DOUBLE) / 100 AS aov,
       CAST(round(gmv, 2) AS DOUBLE) AS gmv,
       CASE WHEN orders >= mo AND CAST(gmv AS DOUBLE) / orders >= ma AND CAST(gmv AS DOUBLE) >= mg THEN 1 ELSE 0 END AS star
FROM c, m
ORDER BY category
