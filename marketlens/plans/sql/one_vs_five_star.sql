SELECT review_score,
    sum(delivery_days)::DOUBLE / count(delivery_days) AS avg_delivery_days,
    sum(price)::DOUBLE / count(price) AS avg_price,
    sum(freight_value)::DOUBLE / count(freight_value) AS avg_freight
FROM master WHERE review_score IN (1, 5) GROUP BY 1
