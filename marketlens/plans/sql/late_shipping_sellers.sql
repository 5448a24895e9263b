SELECT seller_id, avg(shipping_delay_days) AS avg_shipping_delay
FROM master WHERE seller_id IS NOT NULL AND shipping_delay_days IS NOT NULL GROUP BY 1
ORDER BY avg_shipping_delay DESC, seller_id LIMIT 10
