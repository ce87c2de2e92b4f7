-- Active sellers, first-time sellers, GMV and GMV per active seller per purchase month of delivered orders.
WITH sm AS (
    SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS month, sum(i.price) AS gmv
    FROM order_items i JOIN order_headers o USING (order_id)
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2
), f AS (
    SELECT seller_id, min(month) AS first_month FROM sm GROUP BY 1
), g AS (
    SELECT sm.month, count(*) AS active_sellers, count(*) FILTER (WHERE sm.month = f.first_month) AS new_sellers,
           sum(sm.gmv) AS gmv
    FROM sm JOIN f USING (seller_id)
    GROUP BY 1
)
SELECT month, active_sellers, new_sellers, CAST(round(gmv, 2) AS DOUBLE) AS gmv,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + active_sellers * 100) // (2 * active_sellers * 100)) AS DOUBLE) / 100
           AS gmv_per_seller
FROM g
ORDER BY month
