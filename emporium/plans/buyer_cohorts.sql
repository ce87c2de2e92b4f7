-- Month of each buyer's first delivered order.
WITH o AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
    FROM order_headers o JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
)
SELECT customer_unique_id, strftime(min(ts), '%Y-%m') AS cohort_month FROM o GROUP BY 1
