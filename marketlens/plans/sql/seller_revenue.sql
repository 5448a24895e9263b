SELECT seller_id, sum(coalesce(payment_value, 0))::DOUBLE AS revenue
FROM master WHERE order_status = 'delivered'  GROUP BY 1
