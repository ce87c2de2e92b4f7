-- Exact sums of price and freight per seller.
SELECT seller_id, sum(price) AS price, sum(freight_value) AS freight_value FROM order_items GROUP BY 1
