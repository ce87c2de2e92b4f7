-- Orders whose amount exceeds the mean order amount.
WITH a AS (SELECT order_id, sum(price) AS order_amount FROM order_items GROUP BY 1)
SELECT order_id, order_amount FROM a WHERE order_amount > (SELECT avg(order_amount) FROM a)
