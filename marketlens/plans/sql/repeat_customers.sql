SELECT customer_unique_id, count(DISTINCT order_id)::BIGINT AS order_count
FROM master WHERE order_status = 'delivered'
GROUP BY 1 HAVING count(DISTINCT order_id) > 1
