-- The order table scanned by name.
SELECT * FROM order_headers
