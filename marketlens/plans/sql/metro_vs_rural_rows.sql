WITH agg AS (
    SELECT CASE WHEN customer_city IN ('sao paulo', 'rio de janeiro', 'belo horizonte', 'brasilia', 'curitiba', 'porto alegre')
            THEN 'Metro' ELSE 'Rural' END AS area_type,
        (sum(payment_value) * 100)::HUGEINT AS s, count(payment_value)::HUGEINT AS n,
        count(DISTINCT customer_unique_id)::BIGINT AS customers
    FROM master WHERE order_status = 'delivered' GROUP BY 1
)
SELECT area_type,
    CASE WHEN n = 0 THEN NULL ELSE (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_spending,
    customers
FROM agg
