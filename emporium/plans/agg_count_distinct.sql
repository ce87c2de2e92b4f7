-- Distinct orders and products sold per month.
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT i.order_id) AS orders,
       count(DISTINCT i.product_id) AS products
FROM order_items i JOIN order_headers o USING (order_id) GROUP BY 1
