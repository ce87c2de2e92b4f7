SELECT 'order_without_customer', 'order_headers', count(*) FROM order_headers WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'order_without_items', 'order_headers', count(*) FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM order_items)
UNION ALL
SELECT 'order_without_payment', 'order_headers', count(*) FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM order_payments)
UNION ALL
SELECT 'unclean_status', 'order_headers', count(*) FROM order_headers
WHERE order_status <> lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g'))
UNION ALL
SELECT 'delivered_without_date', 'order_headers', count(*) FROM order_headers
WHERE lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT 'carrier_before_approval', 'order_headers', count(*) FROM order_headers WHERE order_delivered_carrier_date < order_approved_at
UNION ALL
SELECT 'item_without_order', 'order_items', count(*) FROM order_items WHERE order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL
SELECT 'item_without_product', 'order_items', count(*) FROM order_items WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'item_without_seller', 'order_items', count(*) FROM order_items WHERE seller_id NOT IN (SELECT seller_id FROM sellers)
UNION ALL
SELECT 'payment_without_order', 'order_payments', count(*) FROM order_payments WHERE order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL
SELECT 'review_without_order', 'order_reviews', count(*) FROM order_reviews WHERE order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL
SELECT 'category_without_translation', 'products', count(*) FROM products
WHERE product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL)
