SELECT product_category_name_english, sum(coalesce(payment_value, 0))::DOUBLE AS revenue
FROM master WHERE order_status = 'delivered' AND product_category_name_english IS NOT NULL GROUP BY 1
