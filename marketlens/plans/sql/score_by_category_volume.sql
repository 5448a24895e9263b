WITH per AS (
    SELECT product_category_name_english, count(*)::BIGINT AS rows,
        sum(review_score)::DOUBLE / count(review_score) AS avg_score
    FROM master WHERE product_category_name_english IS NOT NULL GROUP BY 1
)
(SELECT 'most' AS "group", product_category_name_english, rows, avg_score FROM per ORDER BY rows DESC, product_category_name_english LIMIT 20)
UNION ALL
(SELECT 'least' AS "group", product_category_name_english, rows, avg_score FROM per ORDER BY rows ASC, product_category_name_english LIMIT 20)
