-- Summed review score per order, 0 without reviews.
SELECT o.order_id, CAST(coalesce(r.s, 0) AS BIGINT) AS review_points
FROM order_headers o LEFT JOIN (SELECT order_id, sum(review_score) AS s FROM order_reviews GROUP BY 1) r USING (order_id)
