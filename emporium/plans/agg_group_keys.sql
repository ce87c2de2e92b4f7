-- Orders per purchase month and status.
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, order_status, count(*) AS orders FROM order_headers GROUP BY 1, 2
