WITH per AS (
    SELECT product_category_name_english, sum(review_score)::DOUBLE / count(review_score) AS avg_score
    FROM master WHERE product_category_name_english IS NOT NULL GROUP BY 1
), scored AS (SELECT * FROM per WHERE avg_score IS NOT NULL)
(SELECT 'worst' AS "group", product_category_name_english, avg_score FROM scored ORDER BY avg_score ASC, product_category_name_english LIMIT 10)
UNION ALL
(SELECT 'best' AS "group", product_category_name_english, avg_score FROM scored ORDER BY avg_score DESC, product_category_name_english LIMIT 10)
