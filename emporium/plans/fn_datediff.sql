-- Calendar days from purchase to delivery.
SELECT order_id, CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER)
           AS days_to_deliver
FROM order_headers
