-- Buyers of each cohort (from 2017-01) who bought again in each later month, with percentage.
WITH o AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
    FROM order_headers o JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
), co AS (
    SELECT customer_unique_id, strftime(min(ts), '%Y-%m') AS cohort FROM o GROUP BY 1
), sz AS (
    SELECT cohort, count(*) AS total FROM co GROUP BY 1
), bm AS (
    SELECT DISTINCT customer_unique_id, month FROM o
), r AS (
    SELECT co.cohort, bm.month, count(*) AS rep
    FROM bm JOIN co USING (customer_unique_id)
    WHERE bm.month > co.cohort
    GROUP BY 1, 2
)
SELECT r.cohort AS cohort_month, sz.total AS total_users, r.month AS purchase_month, r.rep AS repurchase_users,
       CAST((2 * r.rep * 100 * 10 + sz.total) // (2 * sz.total) AS DOUBLE) / 10 AS retention_pct
FROM r JOIN sz USING (cohort)
WHERE r.cohort >= '2017-01'
ORDER BY 1, 3
