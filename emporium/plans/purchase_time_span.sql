-- First and last purchase time over all orders.
SELECT min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM order_headers
