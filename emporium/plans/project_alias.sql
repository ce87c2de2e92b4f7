-- Orders with renamed columns and a literal.
SELECT order_id AS id, order_status AS status, 'order' AS record_type FROM order_headers
