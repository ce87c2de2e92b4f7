-- Rows, columns, column list and purchase time span of the item-grain wide order table.
WITH fact AS (
    SELECT o.order_purchase_timestamp
    FROM order_headers o LEFT JOIN order_items i USING (order_id)
)
SELECT count(*) AS rows, 35 AS columns,
       'order_id,order_item_id,customer_id,order_status,order_purchase_timestamp,product_id,seller_id,price,freight_value,product_category_name,product_category_name_english,total_payment,payment_methods,payment_types,avg_review_score,customer_unique_id,customer_state,purchase_year,purchase_month,purchase_weekday,purchase_hour,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date,customer_zip_code_prefix,customer_city,shipping_limit_date,product_name_length,product_description_length,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm' AS column_names,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM fact
