-- Orders purchased from 2018 on that arrived after their estimated date.
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date
FROM order_headers
WHERE order_purchase_timestamp >= TIMESTAMP '2018-01-01 00:00:00'
  AND order_delivered_customer_date > order_estimated_delivery_date
