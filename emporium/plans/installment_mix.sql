-- Payment rows of delivered orders by method group: rows, value, share in several instalments.
WITH j AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y') AS year, p.order_id, p.payment_type, p.payment_value,
           p.payment_installments
    FROM order_payments p JOIN order_headers o USING (order_id)
    WHERE o.order_status = 'delivered'
), g AS (
    SELECT CASE WHEN payment_type = 'credit_card' THEN 'credit_card' WHEN payment_type = 'boleto' THEN 'boleto' ELSE 'other' END
               AS payment_group,
           count(*) AS payments, sum(payment_value) AS value, count(*) FILTER (WHERE payment_installments > 1) AS multi
    FROM j GROUP BY 1
)
SELECT payment_group, payments, CAST(round(value, 2) AS DOUBLE) AS value,
       CAST((2 * multi * 10000 + payments) // (2 * payments) AS DOUBLE) / 10000 AS multi_installment_share
FROM g
ORDER BY payment_group
