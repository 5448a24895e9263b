SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       product_category_name_english,
       sum(coalesce(payment_value, 0))::DOUBLE AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders
FROM master
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND product_category_name_english IS NOT NULL
GROUP BY 1, 2
ORDER BY purchase_month, revenue DESC, product_category_name_english
