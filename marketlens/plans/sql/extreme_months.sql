WITH per AS (
    SELECT year(order_purchase_timestamp)::INTEGER AS year1, month(order_purchase_timestamp)::INTEGER AS month1,
        sum(coalesce(payment_value, 0)) AS rev
    FROM master WHERE order_status = 'delivered' GROUP BY 1, 2
)
SELECT year1, month1, rev::DOUBLE AS total_revenue,
    CASE WHEN rev = (SELECT max(rev) FROM per) THEN 'Highest Month' ELSE 'Lowest Month' END AS category
FROM per
WHERE rev = (SELECT max(rev) FROM per) OR rev = (SELECT min(rev) FROM per)
