-- Peak month and least-squares slopes of monthly orders and AOV per calendar month.
WITH sales AS (
    SELECT o.order_id, o.order_purchase_timestamp AS ts, s.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) s USING (order_id)
    WHERE o.order_status = 'delivered'
), m AS (
    SELECT strftime(ts, '%Y-%m') AS month, sum(gmv) AS gmv, count(*) AS orders
    FROM sales GROUP BY 1
), x AS (
    SELECT month, gmv, orders, CAST(gmv AS DOUBLE) / orders AS aov,
           (CAST(substr(month, 1, 4) AS BIGINT) * 12 + CAST(substr(month, 6, 2) AS BIGINT))
             - min(CAST(substr(month, 1, 4) AS BIGINT) * 12 + CAST(substr(month, 6, 2) AS BIGINT)) OVER () AS x
    FROM m
), s AS (
    SELECT count(*) AS n, sum(x) AS sx, sum(orders) AS sy, sum(x * orders) AS sxy, sum(x * x) AS sxx,
           regr_slope(aov, x) AS aov_slope, max(gmv) AS peak
    FROM x
)
SELECT (SELECT month FROM x ORDER BY gmv DESC, month LIMIT 1) AS peak_month,
       CAST(round(peak, 2) AS DOUBLE) AS peak_gmv,
       CASE WHEN n >= 2 AND n * sxx - sx * sx <> 0
            THEN CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS orders_slope,
       CASE WHEN n >= 2 THEN aov_slope END AS aov_slope
FROM s
