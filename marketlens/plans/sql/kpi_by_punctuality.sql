WITH agg AS (
    SELECT late_delivery_flag, sum(coalesce(payment_value, 0)) AS revenue, count(DISTINCT order_id)::BIGINT AS orders,
        sum(review_score)::HUGEINT AS s, count(review_score)::HUGEINT AS n
    FROM master WHERE order_status = 'delivered' GROUP BY 1
)
SELECT late_delivery_flag, revenue::DECIMAL(22, 2) AS revenue, orders,
    CASE WHEN n = 0 THEN NULL ELSE ((200 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_review_score
FROM agg
