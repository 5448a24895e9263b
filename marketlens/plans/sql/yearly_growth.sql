WITH per AS (
    SELECT year(order_purchase_timestamp)::INTEGER AS year1,
        (sum(coalesce(payment_value, 0)) * 100)::HUGEINT AS rev
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), lagged AS (
    SELECT year1, rev, lag(rev) OVER (ORDER BY year1 ASC NULLS FIRST) AS prev FROM per
)
SELECT year1, rev::DOUBLE / 100 AS revenue, prev::DOUBLE / 100 AS previous_year,
    CASE WHEN prev IS NULL OR prev = 0 THEN NULL
        ELSE (sign(rev - prev) * sign(prev) * ((200 * 100 * abs(rev - prev) + abs(prev)) // (2 * abs(prev))))::DOUBLE / 100 END AS yoy_growth_pct
FROM lagged
