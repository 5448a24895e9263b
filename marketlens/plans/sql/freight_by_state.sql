WITH per AS (
    SELECT customer_state, sum(freight_value)::DOUBLE / count(freight_value) AS avg_freight
    FROM master WHERE customer_state IS NOT NULL GROUP BY 1
)
SELECT * FROM per WHERE avg_freight IS NOT NULL ORDER BY avg_freight DESC, customer_state LIMIT 10
