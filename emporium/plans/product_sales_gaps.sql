WITH sold AS (
  SELECT product_id, order_purchase_timestamp::DATE AS day, count(*) AS units
  FROM order_items JOIN order_headers USING (order_id) WHERE order_status = 'delivered' GROUP BY ALL
), market AS (
  SELECT day, sum(units) AS units FROM sold GROUP BY day
), gaps AS (
  SELECT product_id, day AS last_sold, lead(day) OVER p AS sold_again, sum(units) OVER p AS units_before, min(day) OVER p AS first_sold
  FROM sold WINDOW p AS (PARTITION BY product_id ORDER BY day)
), measured AS (
  SELECT product_id, last_sold, sold_again, units_before, sum(units) FILTER (day <= last_sold) AS all_before,
    coalesce(sum(units) FILTER (day > last_sold AND (sold_again IS NULL OR day < sold_again)), 0) AS all_missed
  FROM gaps JOIN market ON day >= first_sold WHERE units_before >= 10 GROUP BY ALL
)
SELECT product_id, last_sold, sold_again, units_before, units_before * all_missed / all_before
FROM measured WHERE units_before * all_missed >= 5 * all_before
