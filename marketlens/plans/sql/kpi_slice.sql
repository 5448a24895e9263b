WITH agg AS (
    SELECT coalesce(sum(coalesce(payment_value, 0)), 0) AS revenue, count(DISTINCT order_id)::BIGINT AS orders,
        sum(review_score)::HUGEINT AS s, count(review_score)::HUGEINT AS n
    FROM master
    WHERE order_status = 'delivered'
        AND order_purchase_timestamp::DATE BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
        AND customer_state IN ('sp', 'rj', 'mg')
)
SELECT revenue::DECIMAL(22, 2) AS revenue, orders,
    CASE WHEN n = 0 THEN NULL ELSE ((200 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_review_score
FROM agg
