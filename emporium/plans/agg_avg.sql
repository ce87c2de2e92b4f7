-- Mean review score per order status, exact to 2 places.
WITH g AS (
    SELECT o.order_status, CAST(sum(r.review_score) AS HUGEINT) AS s, count(r.review_score) AS n
    FROM order_reviews r JOIN order_headers o USING (order_id) GROUP BY 1
)
SELECT order_status, CASE WHEN n <> 0 THEN CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_review_score
FROM g
