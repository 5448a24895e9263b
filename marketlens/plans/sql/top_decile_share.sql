WITH per AS (
    SELECT customer_id, (sum(coalesce(payment_value, 0)) * 100)::HUGEINT AS total
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), tiled AS (
    SELECT total, ntile(10) OVER (ORDER BY total DESC) AS tile FROM per
), sums AS (
    SELECT coalesce(sum(CASE WHEN tile = 1 THEN total END), 0)::HUGEINT AS top, sum(total)::HUGEINT AS allv FROM tiled
)
SELECT CASE WHEN allv IS NULL OR allv = 0 THEN NULL
    ELSE (sign(top) * sign(allv) * ((200 * 100 * abs(top) + abs(allv)) // (2 * abs(allv))))::DOUBLE / 100 END AS top_10_pct_revenue_share
FROM sums
