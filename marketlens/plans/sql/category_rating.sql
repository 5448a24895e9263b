WITH agg AS (
    SELECT product_category_name_english, sum(review_score)::HUGEINT AS s, count(review_score)::HUGEINT AS n
    FROM master WHERE product_category_name_english IS NOT NULL GROUP BY 1
)
SELECT product_category_name_english, CASE WHEN n = 0 THEN NULL ELSE ((200 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_rating FROM agg
