-- GMV share of the top 1, 10 and 20 percent of sellers of delivered items.
WITH s AS (
    SELECT i.seller_id, sum(i.price) AS gmv
    FROM order_items i JOIN order_headers o USING (order_id)
    WHERE o.order_status = 'delivered'
    GROUP BY 1
), r AS (
    SELECT gmv, row_number() OVER (ORDER BY gmv DESC, seller_id) AS rk, count(*) OVER () AS m, sum(gmv) OVER () AS total FROM s
), f AS (
    SELECT * FROM (VALUES (0.01), (0.1), (0.2)) t(f)
), g AS (
    SELECT f.f, CAST(ceil(f.f * max(r.m)) AS BIGINT) AS sellers,
           CAST(coalesce(sum(r.gmv) FILTER (WHERE r.rk <= ceil(f.f * r.m)), 0) * 100 AS HUGEINT) AS top,
           CAST(max(r.total) * 100 AS HUGEINT) AS total
    FROM f, r GROUP BY f.f
)
SELECT CAST(f AS DOUBLE) AS top_fraction, sellers,
       CAST((2 * top * 10000 + total) // (2 * total) AS DOUBLE) / 10000 AS gmv_share
FROM g
ORDER BY top_fraction
