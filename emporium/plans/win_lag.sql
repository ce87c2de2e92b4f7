-- Monthly delivered orders with the previous month's count.
WITH m AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS orders FROM order_headers o WHERE o.order_status = 'delivered' GROUP BY 1)
SELECT month, orders, lag(orders) OVER (ORDER BY month) AS prev_orders FROM m
