-- Delivered orders numbered by purchase time, ties by id.
SELECT order_id, order_purchase_timestamp,
       CAST(row_number() OVER (ORDER BY order_purchase_timestamp, order_id) AS INTEGER) AS position
FROM order_headers o WHERE o.order_status = 'delivered'
