WITH items AS (
  SELECT price, product_id, customer_id, order_purchase_timestamp::DATE AS day
  FROM order_items JOIN order_headers USING (order_id) WHERE order_status = 'delivered'
), sold AS (
  SELECT 'all' AS scope, 'all' AS name, day, sum(price) AS gmv FROM items GROUP BY ALL
  UNION ALL
  SELECT 'category', product_category_name_english, day, sum(price)
  FROM items JOIN products USING (product_id) JOIN category_translation USING (product_category_name) GROUP BY ALL
  UNION ALL
  SELECT 'state', customer_state, day, sum(price) FROM items JOIN customers USING (customer_id) GROUP BY ALL
), days AS (
  SELECT scope, name, unnest(generate_series(min(day)::TIMESTAMP, (SELECT max(day) FROM items)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM sold GROUP BY scope, name
), filled AS (
  SELECT scope, name, day, coalesce(gmv, 0) AS gmv FROM days LEFT JOIN sold USING (scope, name, day)
), judged AS (
  SELECT f.scope, f.name, f.day, f.gmv, quantile_cont((p.gmv * 100)::BIGINT, [0.25, 0.5, 0.75]) AS q
  FROM filled f JOIN filled p ON f.scope = p.scope AND f.name = p.name AND p.day < f.day AND p.day >= f.day - 56 AND (f.day - p.day) % 7 = 0
  GROUP BY ALL HAVING count(*) = 8
)
SELECT scope, name, day, gmv, q[2] / 100, CASE WHEN gmv * 100 > q[3] + 1.5 * (q[3] - q[1]) THEN 'high' ELSE 'low' END
FROM judged WHERE q[1] > 0 AND (gmv * 100 > q[3] + 1.5 * (q[3] - q[1]) OR gmv * 100 < q[1] - 1.5 * (q[3] - q[1]))
