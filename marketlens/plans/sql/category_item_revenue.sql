SELECT product_category_name_english, coalesce(sum(revenue), 0) AS item_revenue
FROM master WHERE product_category_name_english IS NOT NULL GROUP BY 1
ORDER BY item_revenue DESC, product_category_name_english LIMIT 10
