-- Purchase times as text and parsed back.
SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchase_text,
       CAST(strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS parsed
FROM order_headers
