SELECT is_installment, sum(payment_value)::DOUBLE / count(payment_value) AS avg_payment FROM master GROUP BY 1
