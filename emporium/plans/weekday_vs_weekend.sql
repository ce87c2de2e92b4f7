-- Weekday against weekend purchases: orders, GMV, AOV and orders per selling day.
WITH sales AS (
    SELECT o.order_purchase_timestamp AS ts, s.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) s USING (order_id)
    WHERE o.order_status = 'delivered'
), d AS (
    SELECT CASE WHEN isodow(ts) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
           count(*) AS orders, sum(gmv) AS gmv, count(DISTINCT CAST(ts AS DATE)) AS days
    FROM sales GROUP BY 1
)
SELECT day_type, orders, CAST(round(gmv, 2) AS DOUBLE) AS gmv,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + orders * 100) // (2 * orders * 100)) AS DOUBLE) / 100 AS aov,
       CAST((2 * orders * 100 + days) // (2 * days) AS DOUBLE) / 100 AS orders_per_day
FROM d
ORDER BY day_type
