-- Sellers, top-five sellers' GMV share and HHI over sellers per category.
WITH ci AS (
    SELECT i.order_id, i.seller_id, i.price, p.product_category_name, t.product_category_name_english AS category,
           o.order_purchase_timestamp AS ts
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
), s AS (
    SELECT category, seller_id, sum(price) AS gmv FROM ci GROUP BY 1, 2
), r AS (
    SELECT category, seller_id, gmv, row_number() OVER (PARTITION BY category ORDER BY gmv DESC, seller_id) AS rk FROM s
), a AS (
    SELECT category, count(*) AS sellers, CAST(sum(gmv) * 100 AS HUGEINT) AS total,
           CAST(sum(gmv) FILTER (WHERE rk <= 5) * 100 AS HUGEINT) AS top5,
           sum(CAST(gmv * 100 AS HUGEINT) * CAST(gmv * 100 AS HUGEINT)) AS sq
    FROM r GROUP BY 1
)
SELECT category, sellers,
       CASE WHEN total <> 0 THEN CAST(sign(top5) * sign(total) * ((2 * abs(top5) * 10000 + abs(total)) // (2 * abs(total))) AS DOUBLE) / 10000 END AS top5_share,
       CASE WHEN total <> 0 THEN CAST((2 * sq * 10000 + total * total) // (2 * total * total) AS DOUBLE) / 10000 END AS hhi
FROM a
ORDER BY category
