WITH parcels AS (
  SELECT seller_id, order_id, min(shipping_limit_date) AS latest FROM order_items GROUP BY ALL
), scores AS (
  SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY order_id
)
SELECT seller_id, count(*), avg((order_status = 'canceled')::INTEGER),
  avg((order_delivered_carrier_date > latest)::INTEGER),
  avg((order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)::INTEGER) FILTER (order_status = 'delivered'),
  avg((score <= 2)::INTEGER)
FROM parcels JOIN order_headers USING (order_id) LEFT JOIN scores USING (order_id)
GROUP BY seller_id
