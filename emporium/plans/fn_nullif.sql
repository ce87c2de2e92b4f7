-- Price per unit of freight, null where freight is 0.
SELECT order_id, order_item_id,
       CASE WHEN freight_value <> 0 THEN CAST(sign(price) * sign(freight_value) * ((2 * abs(CAST(price * 100 AS HUGEINT)) * 10000
           + abs(CAST(freight_value * 100 AS HUGEINT))) // (2 * abs(CAST(freight_value * 100 AS HUGEINT)))) AS DOUBLE) / 10000 END
           AS price_per_freight
FROM order_items
