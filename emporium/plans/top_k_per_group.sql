-- The three best-selling products of each category.
WITH p AS (
    SELECT i.product_id, t.product_category_name_english AS category, sum(i.price) AS gmv
    FROM order_items i JOIN order_headers o USING (order_id) JOIN products p USING (product_id) JOIN category_translation t ON t.product_category_name = p.product_category_name WHERE o.order_status = 'delivered' GROUP BY 1, 2
), r AS (
    SELECT category, product_id, gmv, row_number() OVER (PARTITION BY category ORDER BY gmv DESC, product_id) AS rank FROM p
)
SELECT category, product_id, gmv, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
