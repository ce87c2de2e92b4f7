-- Freight against price of delivered items per band of great-circle distance from seller to customer.
WITH c AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM geolocation GROUP BY 1
), r AS (
    SELECT s.seller_zip_code_prefix AS seller_zip, cu.customer_zip_code_prefix AS customer_zip,
           count(*) AS items, sum(i.price) AS gmv, sum(i.freight_value) AS freight
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN sellers s USING (seller_id)
    JOIN customers cu ON cu.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2
), d AS (
    SELECT r.*,
           2 * 6371.0 * asin(sqrt(pow(sin((radians(cc.lat) - radians(sc.lat)) / 2), 2)
               + cos(radians(sc.lat)) * cos(radians(cc.lat)) * pow(sin((radians(cc.lng) - radians(sc.lng)) / 2), 2))) AS km
    FROM r
    LEFT JOIN c sc ON sc.zip = r.seller_zip
    LEFT JOIN c cc ON cc.zip = r.customer_zip
), g AS (
    SELECT CASE WHEN km IS NULL THEN 'unknown' WHEN km < 100 THEN '0-100km' WHEN km < 500 THEN '100-500km'
                WHEN km < 1000 THEN '500-1000km' WHEN km < 2000 THEN '1000-2000km' ELSE '2000km+' END AS distance_band,
           CASE WHEN km IS NULL THEN 6 WHEN km < 100 THEN 1 WHEN km < 500 THEN 2
                WHEN km < 1000 THEN 3 WHEN km < 2000 THEN 4 ELSE 5 END AS band_order,
           sum(items) AS items, CAST(sum(gmv) * 100 AS HUGEINT) AS gmv_cents, CAST(sum(freight) * 100 AS HUGEINT) AS freight_cents
    FROM d GROUP BY 1, 2
)
SELECT distance_band, items, CAST(gmv_cents AS DOUBLE) / 100 AS gmv, CAST(freight_cents AS DOUBLE) / 100 AS freight,
       CAST(sign(freight_cents) * ((2 * abs(freight_cents) * 100 + items * 100) // (2 * items * 100)) AS DOUBLE) / 100
           AS avg_freight_per_item,
       CASE WHEN gmv_cents <> 0 THEN
           CAST(sign(freight_cents) * sign(gmv_cents) * ((2 * abs(freight_cents) * 10000 + abs(gmv_cents)) // (2 * abs(gmv_cents))) AS DOUBLE) / 10000
       END AS freight_share
FROM g
ORDER BY band_order
