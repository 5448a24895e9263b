WITH per_order AS (
    SELECT customer_city, order_id, sum(coalesce(payment_value, 0)) AS paid
    FROM master WHERE order_status = 'delivered' GROUP BY 1, 2
), per_city AS (
    SELECT customer_city, count(*) AS order_volume, (sum(paid) * 100)::HUGEINT AS rev FROM per_order GROUP BY 1
)
SELECT customer_city, order_volume::BIGINT AS order_volume, rev::DOUBLE / 100 AS revenue,
    ((2 * rev + order_volume) // (2 * order_volume))::DOUBLE / 100 AS avg_order_value
FROM per_city
ORDER BY order_volume DESC, customer_city ASC NULLS FIRST
LIMIT 1
