WITH agg AS (
    SELECT count_if(order_delivered_customer_date > order_estimated_delivery_date)::HUGEINT AS l, count(*)::HUGEINT AS n
    FROM master WHERE order_status = 'delivered'
)
SELECT CASE WHEN n = 0 THEN NULL ELSE ((200 * 100 * l + n) // (2 * n))::DOUBLE / 100 END AS late_delivery_pct FROM agg
