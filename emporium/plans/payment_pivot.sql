-- Yearly payment value with one column per listed payment type.
WITH j AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y') AS year, p.order_id, p.payment_type, p.payment_value,
           p.payment_installments
    FROM order_payments p JOIN order_headers o USING (order_id)
    WHERE o.order_status = 'delivered'
)
SELECT year,
       CAST(round(sum(payment_value) FILTER (WHERE payment_type = 'credit_card'), 2) AS DOUBLE) AS credit_card,
       CAST(round(sum(payment_value) FILTER (WHERE payment_type = 'boleto'), 2) AS DOUBLE) AS boleto,
       CAST(round(sum(payment_value) FILTER (WHERE payment_type = 'voucher'), 2) AS DOUBLE) AS voucher,
       CAST(round(sum(payment_value) FILTER (WHERE payment_type = 'debit_card'), 2) AS DOUBLE) AS debit_card
FROM j
GROUP BY year
ORDER BY year
