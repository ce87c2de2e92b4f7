-- Buyers per RFM segment with share and mean recency, frequency and monetary value.
WITH s AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, i.gmv
    FROM order_headers o
    JOIN (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id) i USING (order_id)
    JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
), b AS (
    SELECT customer_unique_id, max(ts) AS last, count(*) AS frequency, round(sum(gmv), 0) AS monetary FROM s GROUP BY 1
), m AS (
    SELECT customer_unique_id, CAST(date_diff('day', CAST(last AS DATE), DATE '2018-10-01') AS INTEGER) AS recency,
           frequency, monetary
    FROM b
), t AS (
    SELECT customer_unique_id, recency, frequency, monetary,
           CAST(ntile(4) OVER (ORDER BY recency DESC, customer_unique_id) AS INTEGER) AS r_score,
           CAST(ntile(4) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
           CAST(ntile(4) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score
    FROM m
), g AS (
    SELECT CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'high_value'
                WHEN r_score >= 3 AND f_score < 3 THEN 'new_or_developing'
                WHEN r_score < 3 AND f_score >= 3 AND m_score >= 3 THEN 'at_risk'
                WHEN r_score < 3 AND f_score < 3 THEN 'lost'
                ELSE 'regular' END AS rfm_segment,
           count(*) AS user_cnt, CAST(sum(recency) AS HUGEINT) AS r, CAST(sum(frequency) AS HUGEINT) AS f,
           CAST(sum(monetary) AS HUGEINT) AS m
    FROM t GROUP BY 1
)
SELECT rfm_segment, user_cnt,
       CAST((2 * user_cnt * 100 * 10 + sum(user_cnt) OVER ()) // (2 * sum(user_cnt) OVER ()) AS DOUBLE) / 10 AS pct,
       CAST(sign(r) * ((2 * abs(r) * 10 + user_cnt) // (2 * user_cnt)) AS DOUBLE) / 10 AS avg_recency,
       CAST(sign(f) * ((2 * abs(f) * 10 + user_cnt) // (2 * user_cnt)) AS DOUBLE) / 10 AS avg_frequency,
       CAST(sign(m) * ((2 * abs(m) * 10 + user_cnt) // (2 * user_cnt)) AS DOUBLE) / 10 AS avg_monetary
FROM g
ORDER BY user_cnt DESC, rfm_segment
