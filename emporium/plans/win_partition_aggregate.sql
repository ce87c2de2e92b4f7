-- Every seller's item GMV with its state's total and seller count.
WITH s AS (SELECT i.seller_id, sum(i.price) AS gmv FROM order_items i GROUP BY 1)
SELECT l.seller_state, s.seller_id, s.gmv, sum(s.gmv) OVER (PARTITION BY l.seller_state) AS state_gmv,
       count(*) OVER (PARTITION BY l.seller_state) AS state_sellers
FROM s JOIN sellers l USING (seller_id)
