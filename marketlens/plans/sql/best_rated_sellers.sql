WITH per AS (
    SELECT seller_id, sum(review_score)::DOUBLE / count(review_score) AS avg_score
    FROM master WHERE seller_id IS NOT NULL GROUP BY 1
)
SELECT * FROM per WHERE avg_score IS NOT NULL ORDER BY avg_score DESC, seller_id LIMIT 10
