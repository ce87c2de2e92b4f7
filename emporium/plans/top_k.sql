-- The ten largest orders by amount.
SELECT order_id, sum(price) AS order_amount FROM order_items GROUP BY 1 ORDER BY order_amount DESC, order_id LIMIT 10
