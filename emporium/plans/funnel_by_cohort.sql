-- Repurchase funnel (steps 1-3) per first-purchase cohort with conversion between steps.
WITH o AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
    FROM order_headers o JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
), b AS (
    SELECT customer_unique_id, strftime(min(ts), '%Y-%m') AS cohort, count(*) AS n FROM o GROUP BY 1
), c AS (
    SELECT cohort, count(*) FILTER (WHERE n >= 1) AS s1, count(*) FILTER (WHERE n >= 2) AS s2,
           count(*) FILTER (WHERE n >= 3) AS s3
    FROM b GROUP BY 1
)
SELECT cohort AS cohort_month, 1 AS step, s1 AS buyers, CAST(NULL AS DOUBLE) AS conversion FROM c
UNION ALL
SELECT cohort, 2, s2, CASE WHEN s1 <> 0 THEN CAST((2 * s2 * 10000 + s1) // (2 * s1) AS DOUBLE) / 10000 END FROM c
UNION ALL
SELECT cohort, 3, s3, CASE WHEN s2 <> 0 THEN CAST((2 * s3 * 10000 + s2) // (2 * s2) AS DOUBLE) / 10000 END FROM c
ORDER BY 1, 2
