-- Recency, frequency and monetary quartile tiles (4 best) of every buyer, as of 2018-10-01.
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
)
SELECT customer_unique_id, recency, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score FROM t
