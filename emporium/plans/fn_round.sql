-- Order amounts rounded to 0, 1 and 2 places.
SELECT order_id, CAST(round(a, 0) AS DOUBLE) AS amount_0, CAST(round(a, 1) AS DOUBLE) AS amount_1, CAST(round(a, 2) AS DOUBLE) AS amount_2
FROM (SELECT order_id, sum(price) AS a FROM order_items GROUP BY 1)
