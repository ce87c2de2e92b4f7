-- The item-grain wide order table: every order once per item (or once without items), with
-- product, category, payment and review rollups, customer and purchase-time fields.
WITH pay AS (
    SELECT order_id, sum(payment_value) AS total_payment, count(DISTINCT payment_type) AS payment_methods,
           array_to_string(list_sort(list(DISTINCT payment_type) FILTER (WHERE payment_type IS NOT NULL)), '|') AS payment_types
    FROM order_payments GROUP BY 1
), rev AS (
    SELECT order_id, avg(review_score) AS avg_review_score FROM order_reviews GROUP BY 1
)
SELECT o.order_id, i.order_item_id, o.customer_id, o.order_status, o.order_purchase_timestamp, i.product_id, i.seller_id,
       i.price, i.freight_value, p.product_category_name, t.product_category_name_english, pay.total_payment,
       pay.payment_methods, pay.payment_types, rev.avg_review_score, c.customer_unique_id, c.customer_state,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       dayname(o.order_purchase_timestamp) AS purchase_weekday,
       CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, c.customer_zip_code_prefix, c.customer_city, i.shipping_limit_date,
       p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM order_headers o
LEFT JOIN customers c USING (customer_id)
LEFT JOIN pay USING (order_id)
LEFT JOIN rev USING (order_id)
LEFT JOIN order_items i USING (order_id)
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
