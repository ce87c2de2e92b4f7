-- Category GMV in whole units with its descending running sum, ties sharing a value.
WITH c AS (
    SELECT t.product_category_name_english AS category, round(sum(i.price), 0) AS gmv
    FROM order_items i JOIN order_headers o USING (order_id) JOIN products p USING (product_id) JOIN category_translation t ON t.product_category_name = p.product_category_name WHERE o.order_status = 'delivered' GROUP BY 1
)
SELECT category, CAST(gmv AS DOUBLE) AS gmv,
       CAST(sum(gmv) OVER (ORDER BY gmv DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_gmv
FROM c
