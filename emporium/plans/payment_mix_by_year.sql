-- Yearly payment mix per type: orders, rounded total, share of the year, instalments and AOV.
WITH j AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y') AS year, p.order_id, p.payment_type, p.payment_value,
           p.payment_installments
    FROM order_payments p JOIN order_headers o USING (order_id)
    WHERE o.order_status = 'delivered'
), g AS (
    SELECT year, payment_type, count(DISTINCT order_id) AS order_cnt, sum(payment_value) AS total,
           CAST(sum(payment_installments) AS HUGEINT) AS inst, count(*) AS n
    FROM j GROUP BY 1, 2
), y AS (
    SELECT year, CAST(round(sum(payment_value), 0) AS HUGEINT) AS yt FROM j GROUP BY 1
)
SELECT g.year, payment_type, order_cnt, CAST(round(total, 0) AS DOUBLE) AS total_payment,
       CASE WHEN yt <> 0 THEN CAST(sign(round(total, 0)) * sign(yt) * ((2 * abs(CAST(round(total, 0) AS HUGEINT)) * 100 * 10 + abs(yt))
           // (2 * abs(yt))) AS DOUBLE) / 10 END AS payment_pct,
       CAST(sign(inst) * ((2 * abs(inst) * 10 + n) // (2 * n)) AS DOUBLE) / 10 AS avg_installments,
       CAST(sign(total) * ((2 * abs(CAST(total * 100 AS HUGEINT)) + order_cnt * 100) // (2 * order_cnt * 100)) AS DOUBLE) AS avg_order_value
FROM g JOIN y USING (year)
ORDER BY g.year, total_payment DESC, payment_type
