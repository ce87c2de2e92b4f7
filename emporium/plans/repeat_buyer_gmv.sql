-- One-time against repeat buyers: buyers, GMV and share of GMV.
WITH s AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, i.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) i USING (order_id)
    JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
), b AS (
    SELECT customer_unique_id, count(*) AS n, sum(gmv) AS gmv FROM s GROUP BY 1
), g AS (
    SELECT CASE WHEN n = 1 THEN 'one_time' ELSE 'repeat' END AS buyer_type, count(*) AS buyers, sum(gmv) AS gmv
    FROM b GROUP BY 1
), t AS (
    SELECT buyer_type, buyers, gmv, CAST(sum(gmv) OVER () * 100 AS HUGEINT) AS total FROM g
)
SELECT buyer_type, buyers, CAST(round(gmv, 2) AS DOUBLE) AS gmv,
       CASE WHEN total <> 0 THEN CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 10000 + total) // (2 * total)) AS DOUBLE) / 10000 END
           AS gmv_share
FROM t
ORDER BY buyer_type
