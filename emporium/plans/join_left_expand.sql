-- Every order with its items, orders without items once.
SELECT o.order_id, o.order_status, i.order_item_id, i.price FROM order_headers o LEFT JOIN order_items i USING (order_id)
