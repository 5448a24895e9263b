WITH top AS (
    SELECT customer_city FROM master WHERE customer_city IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, customer_city LIMIT 10
)
SELECT order_id, order_item_id, payment_sequential, review_id, customer_city, delivery_days, payment_value
FROM master WHERE customer_city IN (SELECT customer_city FROM top)
