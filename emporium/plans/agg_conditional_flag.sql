-- Per buyer: 1 if any order was canceled.
SELECT c.customer_unique_id, max(CASE WHEN o.order_status = 'canceled' THEN 1 ELSE 0 END) AS has_canceled
FROM order_headers o JOIN customers c USING (customer_id) GROUP BY 1
