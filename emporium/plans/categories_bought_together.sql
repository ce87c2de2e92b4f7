WITH held AS (
  SELECT DISTINCT order_id, product_category_name_english AS category
  FROM order_items JOIN order_headers USING (order_id) JOIN products USING (product_id)
  JOIN category_translation USING (product_category_name)
  WHERE order_status = 'delivered'
), single AS (
  SELECT category, count(*) AS n FROM held GROUP BY category
), pairs AS (
  SELECT a.category, b.category AS other_category, count(*) AS pair_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.category <> b.category GROUP BY ALL
)
SELECT p.category, p.other_category, pair_orders, pair_orders / a.n AS confidence,
  (pair_orders / a.n) / (b.n / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM pairs p JOIN single a ON p.category = a.category JOIN single b ON p.other_category = b.category
