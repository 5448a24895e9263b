WITH per AS (
    SELECT customer_state, count(*)::BIGINT AS rows, sum(delivery_days)::DOUBLE / count(delivery_days) AS avg_delivery_days
    FROM master WHERE customer_state IS NOT NULL GROUP BY 1
)
(SELECT 'most' AS "group", customer_state, rows, avg_delivery_days FROM per ORDER BY rows DESC, customer_state LIMIT 10)
UNION ALL
(SELECT 'least' AS "group", customer_state, rows, avg_delivery_days FROM per ORDER BY rows ASC, customer_state LIMIT 30)
