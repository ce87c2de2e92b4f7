-- Every order with purchase year, month, weekday name and hour.
SELECT *, CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       dayname(order_purchase_timestamp) AS purchase_weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour
FROM order_headers
