-- Monthly GMV and share of month of the five overall top categories, zero-filled.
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
), top AS (
    SELECT category FROM c ORDER BY gmv DESC, category LIMIT 5
), mt AS (
    SELECT strftime(ts, '%Y-%m') AS month, sum(price) AS total FROM ci GROUP BY 1
), mc AS (
    SELECT strftime(ts, '%Y-%m') AS month, category, sum(price) AS gmv FROM ci GROUP BY 1, 2
), g AS (
    SELECT mt.month, top.category, coalesce(mc.gmv, 0) AS gmv, mt.total
    FROM mt CROSS JOIN top LEFT JOIN mc ON mc.month = mt.month AND mc.category = top.category
)
SELECT month, category, CAST(round(gmv, 2) AS DOUBLE) AS gmv,
       CASE WHEN total <> 0 THEN CAST(sign(gmv) * sign(total) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 10000 + abs(CAST(total * 100 AS HUGEINT)))
           // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DOUBLE) / 10000 END AS share
FROM g
ORDER BY month, category
