SELECT review_score, sum(delivery_days)::DOUBLE / count(delivery_days) AS avg_delivery_days
FROM master WHERE review_score IS NOT NULL GROUP BY 1
