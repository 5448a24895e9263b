-- The mean score of the seller's reviews that were created before each purchase.
WITH purchases AS (
    SELECT DISTINCT i.order_id, i.seller_id, o.order_purchase_timestamp AS at
    FROM typed_orders o JOIN order_items i USING (order_id)
    WHERE o.order_purchase_timestamp IS NOT NULL
),
seller_reviews AS (
    SELECT DISTINCT i.seller_id, r.review_id, r.order_id, r.review_score, r.review_creation_date AS created
    FROM typed_reviews r JOIN order_items i USING (order_id)
)
SELECT p.order_id, p.seller_id, count(r.review_id) AS known_reviews, avg(r.review_score) AS known_score
FROM purchases p LEFT JOIN seller_reviews r ON r.seller_id = p.seller_id AND r.created < p.at
GROUP BY ALL
