WITH sold AS (
  SELECT product_category_name_english AS category, strftime(order_purchase_timestamp, '%Y-%m') AS month, product_id,
    count(*) AS units, sum(price) AS sales
  FROM order_items JOIN order_headers USING (order_id) JOIN products USING (product_id)
  JOIN category_translation USING (product_category_name)
  WHERE order_status = 'delivered' GROUP BY ALL
), months AS (
  SELECT category, month, lag(month) OVER (PARTITION BY category ORDER BY month) AS prev_month
  FROM (SELECT DISTINCT category, month FROM sold)
), now AS (
  SELECT s.*, m.prev_month FROM sold s JOIN months m USING (category, month) WHERE m.prev_month IS NOT NULL
), before AS (
  SELECT s.category, m.month, s.product_id, s.units, s.sales
  FROM sold s JOIN months m ON s.category = m.category AND s.month = m.prev_month
), both_months AS (
  SELECT coalesce(n.category, b.category) AS category, coalesce(n.month, b.month) AS month, n.units, n.sales,
    b.units AS old_units, b.sales AS old_sales
  FROM now n FULL JOIN before b ON n.category = b.category AND n.month = b.month AND n.product_id = b.product_id
), sums AS (
  SELECT category, month, sum(sales) AS gmv, sum(old_sales) AS prev_gmv,
    coalesce(sum(sales) FILTER (old_sales IS NULL), 0) AS gained, coalesce(sum(old_sales) FILTER (sales IS NULL), 0) AS lost,
    coalesce(sum((units - old_units) * old_sales::DOUBLE / old_units), 0) AS volume
  FROM both_months GROUP BY category, month
)
SELECT category, month, gmv::DOUBLE, prev_gmv::DOUBLE, gained::DOUBLE, -lost::DOUBLE, round(volume::DECIMAL(28,7), 2)::DOUBLE,
  round((gmv::DOUBLE - prev_gmv::DOUBLE - gained::DOUBLE + lost::DOUBLE - volume)::DECIMAL(28,7), 2)::DOUBLE
FROM sums
