WITH per AS (
    SELECT customer_state, sum(delivery_days)::DOUBLE / count(delivery_days) AS avg_delivery_days
    FROM master WHERE customer_state IS NOT NULL GROUP BY 1
)
SELECT customer_state, avg_delivery_days,
    row_number() OVER (ORDER BY avg_delivery_days DESC NULLS LAST, customer_state)::INTEGER AS slow_rank
FROM per
