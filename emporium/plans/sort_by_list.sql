-- Status counts by position in a list, unlisted first.
SELECT order_status, count(*) AS orders,
       CAST(CASE order_status WHEN 'delivered' THEN 1 WHEN 'shipped' THEN 2 WHEN 'canceled' THEN 3 ELSE 0 END AS INTEGER) AS list_position
FROM order_headers GROUP BY 1 ORDER BY 3, 1
