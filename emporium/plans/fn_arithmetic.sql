-- Price plus and minus freight, twice the price, freight over price.
SELECT order_id, order_item_id, price + freight_value AS total, price - freight_value AS margin, price * 2 AS double_price,
       CASE WHEN price <> 0 THEN CAST(sign(freight_value) * sign(price) * ((2 * abs(CAST(freight_value * 100 AS HUGEINT)) * 10000
           + abs(CAST(price * 100 AS HUGEINT))) // (2 * abs(CAST(price * 100 AS HUGEINT)))) AS DOUBLE) / 10000 END AS freight_ratio
FROM order_items
