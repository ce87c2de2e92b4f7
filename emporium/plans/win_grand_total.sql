-- Payment rows per type with the share of all rows.
WITH g AS (SELECT payment_type, count(*) AS payments FROM order_payments GROUP BY 1)
SELECT payment_type, payments,
       CAST((2 * payments * 10000 + sum(payments) OVER ()) // (2 * sum(payments) OVER ()) AS DOUBLE) / 10000 AS share
FROM g
