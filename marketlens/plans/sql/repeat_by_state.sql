WITH per AS (
    SELECT customer_unique_id, customer_state, count(DISTINCT order_id) AS n
    FROM master WHERE order_status = 'delivered' GROUP BY 1, 2
)
SELECT customer_state, count(*)::BIGINT AS repeat_customers FROM per WHERE n > 1 GROUP BY 1
