SELECT customer_state, avg(late_delivery_flag) AS late_rate
FROM master WHERE delivered_flag = 1 AND customer_state IS NOT NULL GROUP BY 1
ORDER BY late_rate DESC, customer_state LIMIT 10
