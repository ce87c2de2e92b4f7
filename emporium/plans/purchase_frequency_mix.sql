-- Share of buyers with 1, 2-3 and 4 or more delivered orders.
WITH o AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
    FROM order_headers o JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
), n AS (
    SELECT customer_unique_id, count(*) AS n FROM o GROUP BY 1
), g AS (
    SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 3 THEN '2-3' ELSE '4+' END AS bucket, count(*) AS buyers FROM n GROUP BY 1
)
SELECT bucket, buyers,
       CAST((2 * buyers * 10000 + sum(buyers) OVER ()) // (2 * sum(buyers) OVER ()) AS DOUBLE) / 10000 AS share
FROM g
ORDER BY bucket
