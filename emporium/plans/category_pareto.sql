-- Top ten categories by rounded GMV with share, cumulative share (ties share one value) and rank.
WITH ci AS (
    SELECT i.order_id, i.seller_id, i.price, p.product_category_name, t.product_category_name_english AS category,
           o.order_purchase_timestamp AS ts
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
), c AS (
    SELECT category, round(sum(price), 0) AS gmv, count(DISTINCT order_id) AS order_cnt FROM ci GROUP BY 1
), r AS (
    SELECT category, gmv, order_cnt, CAST(sum(gmv) OVER () AS HUGEINT) AS total,
           CAST(sum(gmv) OVER (ORDER BY gmv DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS HUGEINT) AS cum,
           row_number() OVER (ORDER BY gmv DESC, category) AS rk
    FROM c
)
SELECT category, CAST(gmv AS DOUBLE) AS gmv, order_cnt,
       CASE WHEN total <> 0 THEN CAST(sign(gmv) * sign(total) * ((2 * abs(CAST(gmv AS HUGEINT)) * 1000 + abs(total)) // (2 * abs(total))) AS DOUBLE) / 1000 END AS gmv_share,
       CASE WHEN total <> 0 THEN CAST(sign(cum) * sign(total) * ((2 * abs(cum) * 1000 + abs(total)) // (2 * abs(total))) AS DOUBLE) / 1000 END AS cumulative_share,
       CAST(rk AS INTEGER) AS rank
FROM r
WHERE rk <= 10
ORDER BY rk
