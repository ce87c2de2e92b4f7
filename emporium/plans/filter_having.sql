-- Categories with at least 100 delivered orders.
SELECT t.product_category_name_english AS category, count(DISTINCT i.order_id) AS orders
FROM order_items i JOIN order_headers o USING (order_id) JOIN products p USING (product_id) JOIN category_translation t ON t.product_category_name = p.product_category_name
WHERE o.order_status = 'delivered'
GROUP BY 1 HAVING count(DISTINCT i.order_id) >= 100
