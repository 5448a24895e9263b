SELECT count(DISTINCT customer_unique_id)::BIGINT AS unique_customers
FROM master WHERE order_status = 'delivered'
