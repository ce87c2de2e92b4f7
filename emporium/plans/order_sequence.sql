-- Each buyer's delivered orders numbered by purchase time, ties by order id.
WITH o AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
    FROM order_headers o JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
)
SELECT customer_unique_id, order_id, ts AS order_purchase_timestamp,
       CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS INTEGER) AS order_seq
FROM o
