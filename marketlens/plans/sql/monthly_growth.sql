WITH per AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
        (sum(coalesce(payment_value, 0)) * 100)::HUGEINT AS rev
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), lagged AS (
    SELECT year_month, rev, lag(rev) OVER (ORDER BY year_month ASC NULLS FIRST) AS prev FROM per
)
SELECT year_month, rev::DOUBLE / 100 AS revenue, prev::DOUBLE / 100 AS previous_month_revenue,
    CASE WHEN prev IS NULL OR prev = 0 THEN NULL
        ELSE (sign(rev - prev) * sign(prev) * ((200 * 100 * abs(rev - prev) + abs(prev)) // (2 * abs(prev))))::DOUBLE / 100 END AS mom_growth_pct
FROM lagged
