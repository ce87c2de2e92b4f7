WITH monthly AS (
  SELECT product_category_name_english AS category, product_id, strftime(order_purchase_timestamp, '%Y-%m') AS month,
    count(*) AS units, sum(price)::DOUBLE / count(*) AS price
  FROM order_items JOIN order_headers USING (order_id) JOIN products USING (product_id)
  JOIN category_translation USING (product_category_name)
  WHERE order_status = 'delivered' AND price > 0 GROUP BY ALL
), points AS (
  SELECT category, product_id, price, ln(price) AS x, ln(units / sum(units) OVER (PARTITION BY month)) AS y FROM monthly
), centred AS (
  SELECT category, product_id, x - avg(x) OVER p AS x, y - avg(y) OVER p AS y, max(price) OVER p - min(price) OVER p > 1e-9 AS varies
  FROM points WINDOW p AS (PARTITION BY category, product_id)
)
SELECT category, count(DISTINCT product_id), count(*), sum(x * y) / sum(x * x) FROM centred WHERE varies GROUP BY category
