-- Orders, revenue and mean review score of delivered orders per purchase date.
WITH delivered AS (
    SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS purchase_date
    FROM typed_orders
    WHERE regexp_replace(lower(order_status), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = 'delivered'
),
paid AS (
    SELECT order_id, sum(payment_value) AS revenue
    FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM payments) GROUP BY order_id
),
scored AS (
    SELECT order_id, sum(review_score) AS points, count(review_score) AS scores
    FROM (SELECT DISTINCT order_id, review_id, review_score FROM reviews) GROUP BY order_id
)
SELECT purchase_date, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue, sum(points) / sum(scores) AS avg_review_score
FROM delivered LEFT JOIN paid USING (order_id) LEFT JOIN scored USING (order_id)
GROUP BY purchase_date
