WITH per AS (
    SELECT seller_id, (sum(coalesce(payment_value, 0)) * 100)::HUGEINT AS total
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), ranked AS (
    SELECT total, dense_rank() OVER (ORDER BY total DESC) AS r FROM per
), sums AS (
    SELECT coalesce(sum(CASE WHEN r <= 20 THEN total END), 0)::HUGEINT AS top, sum(total)::HUGEINT AS allv FROM ranked
)
SELECT CASE WHEN allv IS NULL OR allv = 0 THEN NULL
    ELSE (sign(top) * sign(allv) * ((200 * 100 * abs(top) + abs(allv)) // (2 * abs(allv))))::DOUBLE / 100 END AS top20_sellers_revenue_pct
FROM sums
