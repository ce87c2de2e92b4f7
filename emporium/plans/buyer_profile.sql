WITH o AS (
  SELECT customer_unique_id AS buyer, order_id, order_purchase_timestamp AS ts, customer_state, customer_city
  FROM order_headers JOIN customers USING (customer_id) WHERE order_status = 'delivered'
), sums AS (
  SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id
), scores AS (
  SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY order_id
), categories AS (
  SELECT buyer, product_category_name_english AS value, count(*) AS n
  FROM o JOIN order_items USING (order_id) JOIN products USING (product_id) JOIN category_translation USING (product_category_name)
  GROUP BY ALL
), methods AS (
  SELECT buyer, payment_type AS value, count(DISTINCT order_id) AS n FROM o JOIN order_payments USING (order_id)
  WHERE payment_type IS NOT NULL GROUP BY ALL
), hours AS (
  SELECT buyer, hour(ts) AS value, count(*) AS n FROM o GROUP BY ALL
)
SELECT buyer, last(customer_state ORDER BY ts, order_id), last(customer_city ORDER BY ts, order_id), count(*), min(ts), max(ts),
  coalesce(sum(gmv), 0),
  (SELECT first(value ORDER BY n DESC, value) FROM categories c WHERE c.buyer = o.buyer),
  (SELECT first(value ORDER BY n DESC, value) FROM methods c WHERE c.buyer = o.buyer),
  (SELECT first(value ORDER BY n DESC, value) FROM hours c WHERE c.buyer = o.buyer), avg(score)
FROM o LEFT JOIN sums USING (order_id) LEFT JOIN scores USING (order_id)
GROUP BY buyer
