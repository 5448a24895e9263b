WITH agg AS (
    SELECT seller_id, count_if(order_status = 'canceled')::HUGEINT AS c, count(*)::HUGEINT AS n
    FROM master  GROUP BY 1
)
SELECT seller_id, ((200 * 100 * c + n) // (2 * n))::DOUBLE / 100 AS cancellation_rate_pct FROM agg
