-- Top five sellers per category by GMV against peers with at least ten orders; item rows are
-- paired with every review row of their order and a missing review scores 0.
WITH j AS (
    SELECT t.product_category_name_english AS category, i.seller_id, i.order_id, i.price, r.review_score
    FROM sellers s
    JOIN order_items i USING (seller_id)
    JOIN order_headers o USING (order_id)
    JOIN products p USING (product_id)
    JOIN category_translation t ON t.product_category_name = p.product_category_name
    LEFT JOIN order_reviews r ON r.order_id = i.order_id
    WHERE o.order_status = 'delivered'
), g0 AS (
    SELECT category, seller_id, count(DISTINCT order_id) AS order_cnt, round(sum(price), 0) AS gmv,
           CAST(sum(coalesce(review_score, 0)) AS HUGEINT) AS ss, count(*) AS n
    FROM j GROUP BY 1, 2
), g AS (
    SELECT category, seller_id, order_cnt, gmv, CAST((2 * ss * 100 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.01 AS avg_score FROM g0
), k AS (
    SELECT * FROM g WHERE order_cnt >= 10
), pe AS (
    SELECT category, count(*) AS peers, sum(gmv) AS peer_gmv, sum(avg_score) AS peer_score, sum(order_cnt) AS peer_orders
    FROM k GROUP BY 1
), r AS (
    SELECT k.*, pe.peers, pe.peer_gmv, pe.peer_score, pe.peer_orders,
           row_number() OVER (PARTITION BY k.category ORDER BY k.gmv DESC, k.seller_id) AS rk
    FROM k JOIN pe USING (category)
), x AS (
    SELECT *, CAST((avg_score * peers - peer_score) * 100 AS HUGEINT) AS sd FROM r WHERE rk <= 5
)
SELECT category, seller_id, order_cnt, CAST(gmv AS DOUBLE) AS gmv, CAST(avg_score AS DOUBLE) AS avg_score,
       CAST(rk AS INTEGER) AS rank_by_gmv,
       CASE WHEN peer_gmv <> 0 THEN CAST(sign(gmv) * sign(peer_gmv) * ((2 * abs(CAST(gmv * peers AS HUGEINT)) * 100 + abs(CAST(peer_gmv AS HUGEINT)))
           // (2 * abs(CAST(peer_gmv AS HUGEINT)))) AS DOUBLE) / 100 END AS gmv_vs_category_avg,
       CAST(sign(sd) * ((2 * abs(sd) * 100 + peers * 100) // (2 * peers * 100)) AS DOUBLE) / 100 AS score_vs_category_avg,
       CAST((2 * order_cnt * 100 * 10 + peer_orders) // (2 * peer_orders) AS DOUBLE) / 10 AS order_pct_in_category
FROM x
ORDER BY category, rank_by_gmv
