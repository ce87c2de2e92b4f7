WITH fences AS (
  SELECT product_id, quantile_cont((price * 100)::BIGINT, 0.25) AS q1, quantile_cont((price * 100)::BIGINT, 0.75) AS q3
  FROM order_items GROUP BY product_id
), sales AS (
  SELECT DISTINCT i.order_id, i.seller_id, c.customer_unique_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
  FROM order_items i JOIN order_headers o USING (order_id) JOIN customers c USING (customer_id)
), worth AS (
  SELECT order_id, sum(price + freight_value) AS worth FROM order_items GROUP BY order_id
), paid AS (
  SELECT order_id, sum(payment_value) AS paid, count(*) FILTER (payment_type = 'voucher') AS vouchers
  FROM order_payments GROUP BY order_id
), found AS (
  SELECT order_id, 'wrong_price' AS reason FROM order_items JOIN fences USING (product_id)
  WHERE price * 100 < q1 - 1.5 * (q3 - q1) OR price * 100 > q3 + 1.5 * (q3 - q1)
  UNION
  SELECT order_id, 'fake_sales' FROM (
    SELECT order_id, count(*) OVER (PARTITION BY customer_unique_id, seller_id, month) AS n FROM sales) WHERE n >= 3
  UNION
  SELECT order_id, 'cash_out' FROM paid LEFT JOIN worth USING (order_id) WHERE paid > coalesce(worth, 0)
  UNION
  SELECT order_id, 'zero_value' FROM paid WHERE paid = 0
  UNION
  SELECT order_id, 'voucher_abuse' FROM paid WHERE vouchers >= 5
)
SELECT order_id, reason FROM found WHERE order_id IN (SELECT order_id FROM order_headers)
