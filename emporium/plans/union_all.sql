-- Order references from items, payments and reviews.
SELECT 'items' AS source, order_id FROM order_items
UNION ALL SELECT 'payments', order_id FROM order_payments
UNION ALL SELECT 'reviews', order_id FROM order_reviews
