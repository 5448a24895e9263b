WITH agg AS (
    SELECT seller_id, sum(review_score)::HUGEINT AS s, count(review_score)::HUGEINT AS n
    FROM master  GROUP BY 1
)
SELECT seller_id, CASE WHEN n = 0 THEN NULL ELSE ((200 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_rating FROM agg
