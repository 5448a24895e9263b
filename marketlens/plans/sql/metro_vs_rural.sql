WITH per AS (
    SELECT customer_unique_id, customer_city, sum(coalesce(payment_value, 0)) AS total
    FROM master WHERE order_status = 'delivered' GROUP BY 1, 2
), agg AS (
    SELECT CASE WHEN customer_city IN ('sao paulo', 'rio de janeiro', 'belo horizonte', 'brasilia', 'curitiba', 'porto alegre')
            THEN 'Metro' ELSE 'Rural' END AS area_type,
        (sum(total) * 100)::HUGEINT AS s, count(*)::BIGINT AS total_customers
    FROM per GROUP BY 1
)
SELECT area_type, s::DOUBLE / 100 AS total_spending,
    (sign(s) * ((2 * abs(s) + total_customers) // (2 * total_customers)))::DOUBLE / 100 AS avg_spending,
    total_customers
FROM agg
