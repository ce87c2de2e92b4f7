-- Freight against price of delivered items per translated product category.
WITH g AS (
    SELECT t.product_category_name_english AS category, count(*) AS items,
           CAST(sum(i.price) * 100 AS HUGEINT) AS gmv_cents, CAST(sum(i.freight_value) * 100 AS HUGEINT) AS freight_cents
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
    GROUP BY 1
)
SELECT category, items, CAST(gmv_cents AS DOUBLE) / 100 AS gmv, CAST(freight_cents AS DOUBLE) / 100 AS freight,
       CAST(sign(freight_cents) * ((2 * abs(freight_cents) * 100 + items * 100) // (2 * items * 100)) AS DOUBLE) / 100
           AS avg_freight_per_item,
       CASE WHEN gmv_cents <> 0 THEN
           CAST(sign(freight_cents) * sign(gmv_cents) * ((2 * abs(freight_cents) * 10000 + abs(gmv_cents)) // (2 * abs(gmv_cents))) AS DOUBLE) / 10000
       END AS freight_share
FROM g
ORDER BY freight_share DESC NULLS LAST, category
