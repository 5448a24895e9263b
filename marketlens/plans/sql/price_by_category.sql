WITH per AS (
    SELECT product_category_name_english, sum(price)::DOUBLE / count(price) AS avg_price
    FROM master WHERE product_category_name_english IS NOT NULL GROUP BY 1
)
SELECT * FROM per WHERE avg_price IS NOT NULL ORDER BY avg_price DESC, product_category_name_english LIMIT 10
