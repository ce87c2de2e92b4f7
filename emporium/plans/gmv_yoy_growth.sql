-- GMV of each month with sales against the same calendar month a year earlier.
WITH sales AS (
    SELECT o.order_purchase_timestamp AS ts, s.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) s USING (order_id)
    WHERE o.order_status = 'delivered'
), m AS (
    SELECT strftime(ts, '%Y-%m') AS month, sum(gmv) AS gmv FROM sales GROUP BY 1
), j AS (
    SELECT m.month, m.gmv, p.gmv AS prior
    FROM m LEFT JOIN m p
      ON p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
)
SELECT month, CAST(round(gmv, 2) AS DOUBLE) AS gmv, CAST(round(prior, 2) AS DOUBLE) AS gmv_prior_year,
       CASE WHEN prior <> 0 THEN
           CAST(sign(gmv - prior) * sign(prior) * ((2 * abs(CAST((gmv - prior) * 100 AS HUGEINT)) * 10000
               + abs(CAST(prior * 100 AS HUGEINT))) // (2 * abs(CAST(prior * 100 AS HUGEINT)))) AS DOUBLE) / 10000
       END AS yoy_growth
FROM j
ORDER BY month
