SELECT order_status, sum(coalesce(payment_value, 0))::DOUBLE AS total_revenue
FROM master WHERE order_status = 'delivered' GROUP BY order_status
