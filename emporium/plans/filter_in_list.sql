-- Orders still open.
SELECT order_id, order_status, order_purchase_timestamp FROM order_headers
WHERE order_status IN ('shipped', 'invoiced', 'processing', 'approved', 'created')
