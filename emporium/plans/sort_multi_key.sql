-- Sellers by state, then item rows descending, then id.
SELECT i.seller_id, count(*) AS items, s.seller_state
FROM order_items i JOIN sellers s USING (seller_id) GROUP BY 1, 3
ORDER BY seller_state, items DESC, seller_id
