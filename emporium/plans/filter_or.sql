-- Order amounts outside 10.00 to 1000.00.
SELECT order_id, order_amount FROM (SELECT order_id, sum(price) AS order_amount FROM order_items GROUP BY 1)
WHERE order_amount > 1000.00 OR order_amount < 10.00
