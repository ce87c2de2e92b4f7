-- Mean review score per reviewed order, every review row counting.
SELECT order_id, avg(review_score) AS avg_review_score FROM order_reviews GROUP BY order_id
