-- Delivered orders per day of the week, Monday first, with shares.
WITH w AS (
    SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday_num,
           dayname(order_purchase_timestamp) AS weekday_name, count(*) AS orders
    FROM order_headers WHERE order_status = 'delivered' GROUP BY 1, 2
)
SELECT weekday_num, weekday_name, orders,
       CAST((2 * orders * 10000 + sum(orders) OVER ()) // (2 * sum(orders) OVER ()) AS DOUBLE) / 10000 AS share
FROM w
ORDER BY weekday_num
