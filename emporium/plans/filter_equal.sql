-- Delivered orders.
SELECT * FROM order_headers WHERE order_status = 'delivered'
