SELECT 'payment_type' AS a_column, 'order_status' AS b_column, payment_type AS a_value, order_status AS b_value, count(*)::BIGINT AS rows
FROM master WHERE payment_type IS NOT NULL AND order_status IS NOT NULL GROUP BY 3, 4
UNION ALL
SELECT 'review_score', 'late_delivery_flag', review_score::VARCHAR, late_delivery_flag::VARCHAR, count(*)::BIGINT
FROM master WHERE review_score IS NOT NULL AND late_delivery_flag IS NOT NULL GROUP BY 3, 4
UNION ALL
SELECT 'order_status', 'delivered_flag', order_status, delivered_flag::VARCHAR, count(*)::BIGINT
FROM master WHERE order_status IS NOT NULL AND delivered_flag IS NOT NULL GROUP BY 3, 4
UNION ALL
SELECT 'payment_type', 'is_installment', payment_type, is_installment::VARCHAR, count(*)::BIGINT
FROM master WHERE payment_type IS NOT NULL AND is_installment IS NOT NULL GROUP BY 3, 4
