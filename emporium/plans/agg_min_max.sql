-- First and last delivered purchase of every buyer.
SELECT c.customer_unique_id, min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM order_headers o JOIN customers c USING (customer_id) WHERE o.order_status = 'delivered' GROUP BY 1
