-- Review rows per score, and all rows.
SELECT review_score, count(*) AS rows FROM order_reviews GROUP BY 1
UNION ALL SELECT NULL, count(*) FROM order_reviews
