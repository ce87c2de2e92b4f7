-- Monthly category GMV and its share of the month.
WITH ci AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, t.product_category_name_english AS category, i.price
    FROM order_items i JOIN order_headers o USING (order_id) JOIN products p USING (product_id) JOIN category_translation t ON t.product_category_name = p.product_category_name WHERE o.order_status = 'delivered'
), f AS (SELECT month, category, sum(price) AS gmv FROM ci GROUP BY 1, 2),
   m AS (SELECT month, sum(price) AS total FROM ci GROUP BY 1)
SELECT f.month, f.category, CAST(round(f.gmv, 2) AS DOUBLE) AS gmv,
       CAST(sign(f.gmv) * ((2 * abs(CAST(f.gmv * 100 AS HUGEINT)) * 10000 + CAST(m.total * 100 AS HUGEINT))
           // (2 * CAST(m.total * 100 AS HUGEINT))) AS DOUBLE) / 10000 AS share
FROM f JOIN m USING (month)
