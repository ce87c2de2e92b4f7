-- Every order with its payments reduced to one row.
SELECT o.order_id, o.order_status, p.total_payment, p.payment_methods
FROM order_headers o
LEFT JOIN (SELECT order_id, sum(payment_value) AS total_payment, count(DISTINCT payment_type) AS payment_methods
           FROM order_payments GROUP BY 1) p USING (order_id)
