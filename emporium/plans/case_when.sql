-- Delivery class of every order.
SELECT order_id, CASE WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
                      WHEN CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE) THEN 'on_time'
                      ELSE 'late' END AS delivery_class
FROM order_headers
