-- Buyers' GMV quartile.
WITH b AS (
    SELECT c.customer_unique_id, sum(i.price) AS gmv
    FROM order_items i JOIN order_headers o USING (order_id) JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered' GROUP BY 1
)
SELECT customer_unique_id, gmv, CAST(ntile(4) OVER (ORDER BY gmv, customer_unique_id) AS INTEGER) AS tile FROM b
