-- Top-1 and top-10 GMV share, categories needed for 80 percent, and HHI over categories.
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
    SELECT category, gmv, row_number() OVER (ORDER BY gmv DESC, category) AS rk,
           sum(gmv) OVER (ORDER BY gmv DESC, category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(gmv) OVER () AS total
    FROM c
), a AS (
    SELECT CAST(max(gmv) * 100 AS HUGEINT) AS top1, CAST(sum(gmv) FILTER (WHERE rk <= 10) * 100 AS HUGEINT) AS top10,
           min(rk) FILTER (WHERE cum >= 0.8 * total) AS k80,
           sum(CAST(gmv * 100 AS HUGEINT) * CAST(gmv * 100 AS HUGEINT)) AS sq,
           CAST(max(total) * 100 AS HUGEINT) AS total, count(*) AS categories
    FROM r
)
SELECT CASE WHEN total <> 0 THEN CAST((2 * top1 * 10000 + total) // (2 * total) AS DOUBLE) / 10000 END AS top1_share,
       CASE WHEN total <> 0 THEN CAST((2 * top10 * 10000 + total) // (2 * total) AS DOUBLE) / 10000 END AS top10_share,
       CAST(k80 AS INTEGER) AS categories_for_80,
       CASE WHEN total <> 0 THEN CAST((2 * sq * 10000 + total * total) // (2 * total * total) AS DOUBLE) / 10000 END AS hhi,
       categories
FROM a
