-- Monthly rounded GMV of five categories against their previous month with sales.
WITH ci AS (
    SELECT i.order_id, i.seller_id, i.price, p.product_category_name, t.product_category_name_english AS category,
           o.order_purchase_timestamp AS ts
    FROM order_items i
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    WHERE o.order_status = 'delivered'
), m AS (
    SELECT strftime(ts, '%Y-%m') AS month, category, round(sum(price), 0) AS gmv
    FROM ci
    WHERE category IN ('health_beauty', 'watches_gifts', 'bed_bath_table', 'sports_leisure', 'computers_accessories')
    GROUP BY 1, 2
), l AS (
    SELECT month, category, gmv, lag(gmv) OVER (PARTITION BY category ORDER BY month) AS prev FROM m
)
SELECT month, category, CAST(gmv AS DOUBLE) AS gmv, CAST(prev AS DOUBLE) AS prev_month_gmv,
       CASE WHEN prev <> 0 THEN
           CAST(sign(gmv - prev) * sign(prev) * ((2 * abs(CAST(gmv - prev AS HUGEINT)) * 1000 + abs(CAST(prev AS HUGEINT)))
               // (2 * abs(CAST(prev AS HUGEINT)))) AS DOUBLE) / 1000 END AS mom_growth
FROM l
ORDER BY category, month
