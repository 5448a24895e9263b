SELECT product_category_name_english,
       count(*)::BIGINT AS rows,
       sum(price)::DOUBLE AS price_sum,
       sum(freight_value)::DOUBLE AS freight_sum,
       CASE WHEN sum(price)::DOUBLE = 0 THEN NULL ELSE sum(freight_value)::DOUBLE * 100 / sum(price)::DOUBLE END AS freight_pct
FROM master
WHERE product_category_name_english IS NOT NULL AND price IS NOT NULL
GROUP BY 1
ORDER BY freight_pct DESC NULLS LAST, product_category_name_english
