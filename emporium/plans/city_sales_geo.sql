-- GMV and orders per customer city (accent, case and space variants merged) with mean position.
WITH sales AS (
    SELECT o.order_id, o.customer_id, s.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) s USING (order_id)
    WHERE o.order_status = 'delivered'
), g AS (
    SELECT c.customer_state, strip_accents(lower(trim(c.customer_city))) AS city, sum(s.gmv) AS gmv, count(*) AS orders
    FROM sales s LEFT JOIN customers c USING (customer_id)
    GROUP BY 1, 2
), geo AS (
    SELECT geolocation_state AS customer_state, strip_accents(lower(trim(geolocation_city))) AS city,
           avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude
    FROM geolocation GROUP BY 1, 2
)
SELECT g.customer_state, g.city, CAST(round(g.gmv, 2) AS DOUBLE) AS gmv, g.orders, geo.latitude, geo.longitude
FROM g LEFT JOIN geo ON geo.customer_state = g.customer_state AND geo.city = g.city
ORDER BY 1, 2
