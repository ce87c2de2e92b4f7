-- Purchase years by GMV, orders, AOV and sales per active month, with a partial-year flag.
WITH sales AS (
    SELECT o.order_id, o.order_purchase_timestamp AS ts, s.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) s USING (order_id)
    WHERE o.order_status = 'delivered'
), y AS (
    SELECT CAST(year(ts) AS INTEGER) AS year, sum(gmv) AS gmv, count(*) AS orders,
           count(DISTINCT strftime(ts, '%Y-%m')) AS active_months
    FROM sales GROUP BY 1
)
SELECT year, CAST(round(gmv, 2) AS DOUBLE) AS gmv, orders,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + orders * 100) // (2 * orders * 100)) AS DOUBLE) / 100 AS aov,
       active_months,
       CAST(sign(gmv) * ((2 * abs(CAST(gmv * 100 AS HUGEINT)) * 100 + active_months * 100) // (2 * active_months * 100)) AS DOUBLE) / 100
           AS gmv_per_active_month,
       CASE WHEN active_months < 12 THEN 1 ELSE 0 END AS partial_year
FROM y
ORDER BY year
