-- Top five sellers' mean item price against their category's mean over sellers with ten orders.
WITH ci AS (
    SELECT i.order_id, i.seller_id, i.price, t.product_category_name_english AS category
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
), s AS (
    SELECT category, seller_id, count(DISTINCT order_id) AS orders, sum(price) AS gmv, count(*) AS items FROM ci GROUP BY 1, 2
), k AS (
    SELECT *, sum(gmv) OVER (PARTITION BY category) AS cg, sum(items) OVER (PARTITION BY category) AS cit,
           row_number() OVER (PARTITION BY category ORDER BY gmv DESC, seller_id) AS rk
    FROM s WHERE orders >= 10
), x AS (
    SELECT *, CAST(gmv * 100 AS HUGEINT) * cit AS pa, items * CAST(cg * 100 AS HUGEINT) AS pb FROM k WHERE rk <= 5
)
SELECT category, seller_id, CAST(round(gmv, 2) AS DOUBLE) AS gmv,
       CAST((2 * CAST(gmv * 100 AS HUGEINT) * 100 + items * 100) // (2 * items * 100) AS DOUBLE) / 100 AS avg_price,
       CAST((2 * CAST(cg * 100 AS HUGEINT) * 100 + cit * 100) // (2 * cit * 100) AS DOUBLE) / 100 AS category_avg_price,
       CASE WHEN pb <> 0 THEN CAST((2 * pa * 100 + pb) // (2 * pb) AS DOUBLE) / 100 END AS price_ratio
FROM x
ORDER BY category, gmv DESC, seller_id
