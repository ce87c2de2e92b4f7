-- Items of delivered orders.
SELECT i.order_id, i.order_item_id, i.price, o.order_purchase_timestamp
FROM order_items i JOIN order_headers o USING (order_id) WHERE o.order_status = 'delivered'
