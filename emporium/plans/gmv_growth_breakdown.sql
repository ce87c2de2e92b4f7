-- Monthly GMV change split into a volume effect and a value effect, from exact values.
WITH sales AS (
    SELECT o.order_purchase_timestamp AS ts, s.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) s USING (order_id)
    WHERE o.order_status = 'delivered'
), m AS (
    SELECT strftime(ts, '%Y-%m') AS month, sum(gmv) AS gmv, count(*) AS orders FROM sales GROUP BY 1
), l AS (
    SELECT month, gmv, orders, lag(gmv) OVER (ORDER BY month) AS pg, lag(orders) OVER (ORDER BY month) AS po
    FROM m
), e AS (
    SELECT month, gmv, gmv - pg AS change, po,
           CAST((orders - po) * pg * 100 AS HUGEINT) AS vol_c,
           CAST(((gmv - pg) * po - (orders - po) * pg) * 100 AS HUGEINT) AS val_c
    FROM l
)
SELECT month, CAST(round(gmv, 2) AS DOUBLE) AS gmv, CAST(round(change, 2) AS DOUBLE) AS gmv_change,
       CASE WHEN po <> 0 THEN CAST(sign(vol_c) * ((2 * abs(vol_c) * 100 + po * 100) // (2 * po * 100)) AS DOUBLE) / 100 END
           AS volume_effect,
       CASE WHEN po <> 0 THEN CAST(sign(val_c) * ((2 * abs(val_c) * 100 + po * 100) // (2 * po * 100)) AS DOUBLE) / 100 END
           AS value_effect
FROM e
ORDER BY month
