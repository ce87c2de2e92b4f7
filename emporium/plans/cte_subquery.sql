-- Delivered orders of buyers with more than one delivered order.
WITH o AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
    FROM order_headers o JOIN customers c USING (customer_id) WHERE o.order_status = 'delivered'
), r AS (
    SELECT customer_unique_id, count(*) AS orders FROM o GROUP BY 1 HAVING count(*) > 1
)
SELECT o.customer_unique_id, o.order_id, o.order_purchase_timestamp, r.orders FROM o JOIN r USING (customer_unique_id)
