-- Freight against price of delivered items per product weight band, lightest band first.
WITH i AS (
    SELECT CASE WHEN p.product_weight_g IS NULL THEN 'unknown'
                WHEN p.product_weight_g < 500 THEN '0-0.5kg'
                WHEN p.product_weight_g < 2000 THEN '0.5-2kg'
                WHEN p.product_weight_g < 5000 THEN '2-5kg'
                WHEN p.product_weight_g < 10000 THEN '5-10kg'
                ELSE '10kg+' END AS weight_band,
           CASE WHEN p.product_weight_g IS NULL THEN 6
                WHEN p.product_weight_g < 500 THEN 1
                WHEN p.product_weight_g < 2000 THEN 2
                WHEN p.product_weight_g < 5000 THEN 3
                WHEN p.product_weight_g < 10000 THEN 4
                ELSE 5 END AS band_order,
           i.price, i.freight_value
    FROM order_items i
    JOIN order_headers o USING (order_id)
    LEFT JOIN products p USING (product_id)
    WHERE o.order_status = 'delivered'
), g AS (
    SELECT weight_band, band_order, count(*) AS items,
           CAST(sum(price) * 100 AS HUGEINT) AS gmv_cents, CAST(sum(freight_value) * 100 AS HUGEINT) AS freight_cents
    FROM i GROUP BY 1, 2
)
SELECT weight_band, items, CAST(gmv_cents AS DOUBLE) / 100 AS gmv, CAST(freight_cents AS DOUBLE) / 100 AS freight,
       CAST(sign(freight_cents) * ((2 * abs(freight_cents) * 100 + items * 100) // (2 * items * 100)) AS DOUBLE) / 100
           AS avg_freight_per_item,
       CAST(sign(gmv_cents) * ((2 * abs(gmv_cents) * 100 + items * 100) // (2 * items * 100)) AS DOUBLE) / 100
           AS avg_price_per_item,
       CASE WHEN gmv_cents <> 0 THEN
           CAST(sign(freight_cents) * sign(gmv_cents) * ((2 * abs(freight_cents) * 10000 + abs(gmv_cents)) // (2 * abs(gmv_cents))) AS DOUBLE) / 10000
       END AS freight_share
FROM g
ORDER BY band_order
