-- Delivered items with category, buyer state and seller state.
SELECT i.order_id, i.order_item_id, t.product_category_name_english AS category, c.customer_state, s.seller_state, i.price
FROM order_items i JOIN order_headers o USING (order_id) JOIN customers c USING (customer_id) JOIN products p USING (product_id) JOIN category_translation t ON t.product_category_name = p.product_category_name
JOIN sellers s USING (seller_id)
WHERE o.order_status = 'delivered'
