-- Buyers with at least one, two and three delivered orders.
WITH o AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
    FROM order_headers o JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
), n AS (
    SELECT customer_unique_id, count(*) AS n FROM o GROUP BY 1
)
SELECT 'orders_1_plus' AS step, count(*) FILTER (WHERE n >= 1) AS count FROM n
UNION ALL SELECT 'orders_2_plus', count(*) FILTER (WHERE n >= 2) FROM n
UNION ALL SELECT 'orders_3_plus', count(*) FILTER (WHERE n >= 3) FROM n
