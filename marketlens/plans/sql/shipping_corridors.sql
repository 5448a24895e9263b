SELECT seller_state, customer_state,
       count(DISTINCT order_id)::BIGINT AS orders,
       count(*)::BIGINT AS rows,
       sum(freight_value)::DOUBLE / count(freight_value) AS avg_freight,
       sum(delivery_days)::DOUBLE / count(delivery_days) AS avg_delivery_days,
       count(*) FILTER (WHERE late_delivery_flag = 1) * 100.0 / count(*) AS late_pct
FROM master
WHERE delivered_flag = 1 AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
ORDER BY rows DESC, seller_state, customer_state
