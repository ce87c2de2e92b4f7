-- Every item with its product's category.
SELECT i.product_id, i.order_id, i.order_item_id, p.product_category_name
FROM order_items i LEFT JOIN products p USING (product_id)
