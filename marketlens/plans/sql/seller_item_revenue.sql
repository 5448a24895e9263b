SELECT seller_id, coalesce(sum(revenue), 0) AS item_revenue
FROM master WHERE seller_id IS NOT NULL GROUP BY 1
ORDER BY item_revenue DESC, seller_id LIMIT 10
