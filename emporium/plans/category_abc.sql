-- Core, potential or tail class of every category by the GMV share ranked before it.
WITH ci AS (
    SELECT i.order_id, i.seller_id, i.price, p.product_category_name, t.product_category_name_english AS category,
           o.order_purchase_timestamp AS ts
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
), c AS (
    SELECT category, sum(price) AS gmv FROM ci GROUP BY 1
), r AS (
    SELECT category, gmv, sum(gmv) OVER () AS total,
           coalesce(sum(gmv) OVER (ORDER BY gmv DESC, category ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
           row_number() OVER (ORDER BY gmv DESC, category) AS rk
    FROM c
)
SELECT category, CAST(round(gmv, 2) AS DOUBLE) AS gmv,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 10000 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) AS DOUBLE) / 10000 AS share,
       CAST(sign(before) * ((2 * abs(CAST(before * 100 AS HUGEINT)) * 10000 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) AS DOUBLE) / 10000 AS share_before,
       CAST(rk AS INTEGER) AS rank,
       CASE WHEN before < 0.8 * total THEN 'core' WHEN before < 0.95 * total THEN 'potential' ELSE 'tail' END AS abc_class
FROM r
ORDER BY rk
