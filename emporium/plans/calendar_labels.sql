-- Year text and month label of every purchase.
SELECT order_id, strftime(order_purchase_timestamp, '%Y') AS year, strftime(order_purchase_timestamp, '%Y-%m') AS month
FROM order_headers
