WITH per AS (
    SELECT customer_unique_id, customer_state, sum(coalesce(payment_value, 0)) AS total
    FROM master WHERE order_status = 'delivered' GROUP BY 1, 2
), tiled AS (
    SELECT customer_state, ntile(10) OVER (ORDER BY total DESC, customer_unique_id ASC NULLS FIRST, customer_state ASC NULLS FIRST) AS tile
    FROM per
), agg AS (
    SELECT customer_state, count_if(tile = 1)::BIGINT AS high_spenders, count(*)::BIGINT AS total_customers
    FROM tiled GROUP BY 1
)
SELECT customer_state, high_spenders, total_customers,
    ((200 * 100 * high_spenders::HUGEINT + total_customers) // (2 * total_customers::HUGEINT))::DOUBLE / 100 AS high_spender_pct
FROM agg
