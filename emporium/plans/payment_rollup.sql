-- One row per paid order: exact total, distinct methods and the sorted method list.
SELECT order_id, sum(payment_value) AS total_payment, count(DISTINCT payment_type) AS payment_methods,
       array_to_string(list_sort(list(DISTINCT payment_type) FILTER (WHERE payment_type IS NOT NULL)), '|') AS payment_types
FROM order_payments
GROUP BY order_id
