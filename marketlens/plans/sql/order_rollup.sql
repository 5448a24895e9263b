SELECT order_id, coalesce(sum(price), 0)::DECIMAL(22, 2) AS price_sum, coalesce(sum(freight_value), 0)::DECIMAL(22, 2) AS freight_sum,
    max(review_score) AS max_review_score, min(customer_id) AS customer_id, min(order_purchase_timestamp) AS order_purchase_timestamp
FROM master GROUP BY 1
