WITH agg AS (
    SELECT CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'Delayed' ELSE 'On Time' END AS delivery_status,
        sum(review_score)::HUGEINT AS s, count(review_score)::HUGEINT AS n
    FROM master WHERE order_status = 'delivered' GROUP BY 1
)
SELECT delivery_status, CASE WHEN n = 0 THEN NULL ELSE ((200 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_rating FROM agg
