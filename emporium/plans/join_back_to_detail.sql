-- Delivered orders with their buyer's first purchase time.
WITH o AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
    FROM order_headers o JOIN customers c USING (customer_id) WHERE o.order_status = 'delivered'
)
SELECT order_id, customer_unique_id, order_purchase_timestamp,
       min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_purchase
FROM o
