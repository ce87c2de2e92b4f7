WITH sales AS (
  SELECT customer_unique_id AS buyer, price,
    date_part('year', order_purchase_timestamp) * 12 + date_part('month', order_purchase_timestamp) AS m
  FROM order_items JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
  WHERE order_status = 'delivered' AND order_purchase_timestamp < TIMESTAMP '2018-09-01'
), cohorts AS (
  SELECT buyer, min(m) AS cohort FROM sales GROUP BY buyer
), sizes AS (
  SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort
), ages AS (
  SELECT unnest(range(1, 600)) AS age
), rates AS (
  SELECT age, sum(size) AS asked FROM ages JOIN sizes ON cohort + age <= 2018 * 12 + 8 GROUP BY age
), back AS (
  SELECT m - cohort AS age, count(DISTINCT buyer) AS buyers, sum(price) AS gmv
  FROM sales JOIN cohorts USING (buyer) GROUP BY ALL
), ahead AS (
  SELECT unnest([1, 2, 3]) AS h
)
SELECT strftime(DATE '2018-08-01' + to_months(h::INTEGER), '%Y-%m'), coalesce(sum(size * buyers / asked), 0)::DOUBLE,
  coalesce(sum(size * gmv::DOUBLE / asked), 0)::DOUBLE
FROM ahead LEFT JOIN sizes ON true LEFT JOIN rates ON rates.age = 2018 * 12 + 8 + h - cohort LEFT JOIN back ON back.age = rates.age
GROUP BY h
