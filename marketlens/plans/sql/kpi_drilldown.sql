WITH d AS (SELECT * FROM master WHERE order_status = 'delivered'),
customer AS (
    SELECT 'customer' AS hierarchy, (2 - (grouping(customer_state) + grouping(customer_city)))::INTEGER AS depth,
        customer_state AS level_1, customer_city AS level_2,
        sum(coalesce(payment_value, 0)) AS revenue, count(DISTINCT order_id)::BIGINT AS orders,
        sum(review_score)::HUGEINT AS s, count(review_score)::HUGEINT AS n
    FROM d GROUP BY ROLLUP (customer_state, customer_city)
),
seller AS (
    SELECT 'seller' AS hierarchy, (2 - (grouping(seller_state) + grouping(seller_id)))::INTEGER AS depth,
        seller_state AS level_1, seller_id AS level_2,
        sum(coalesce(payment_value, 0)) AS revenue, count(DISTINCT order_id)::BIGINT AS orders,
        sum(review_score)::HUGEINT AS s, count(review_score)::HUGEINT AS n
    FROM d GROUP BY ROLLUP (seller_state, seller_id)
)
SELECT hierarchy, depth, level_1, level_2, revenue::DECIMAL(22, 2) AS revenue, orders,
    CASE WHEN n = 0 THEN NULL ELSE ((200 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_review_score
FROM (SELECT * FROM customer UNION ALL SELECT * FROM seller)
