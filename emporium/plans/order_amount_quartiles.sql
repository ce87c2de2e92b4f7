-- Exact continuous quartiles, IQR and 1.5 IQR fences of order amounts (all statuses).
WITH a AS (
    SELECT order_id, sum(price) AS amt FROM order_items GROUP BY order_id
), r AS (
    SELECT order_id, amt, row_number() OVER (ORDER BY amt, order_id) AS pos FROM a
), p AS (
    SELECT n, (n - 1) * 0.25 AS h1, (n - 1) * 0.75 AS h3 FROM (SELECT count(*) AS n FROM a)
), v AS (
    SELECT p.n,
           max(r.amt) FILTER (WHERE r.pos = floor(p.h1) + 1) AS l1, max(r.amt) FILTER (WHERE r.pos = least(floor(p.h1) + 2, p.n)) AS u1,
           max(r.amt) FILTER (WHERE r.pos = floor(p.h3) + 1) AS l3, max(r.amt) FILTER (WHERE r.pos = least(floor(p.h3) + 2, p.n)) AS u3,
           p.h1 - floor(p.h1) AS f1, p.h3 - floor(p.h3) AS f3
    FROM r, p GROUP BY p.n, p.h1, p.h3
), q AS (
    SELECT n, l1 + f1 * (u1 - l1) AS q1, l3 + f3 * (u3 - l3) AS q3 FROM v
), f AS (
    SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
SELECT n AS orders, CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3, CAST(iqr AS DOUBLE) AS iqr,
       CAST(lower_fence AS DOUBLE) AS lower_fence, CAST(upper_fence AS DOUBLE) AS upper_fence
FROM f
