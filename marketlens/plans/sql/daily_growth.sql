WITH per AS (
    SELECT order_purchase_timestamp::DATE AS order_date,
        (sum(coalesce(payment_value, 0)) * 100)::HUGEINT AS rev
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), lagged AS (
    SELECT order_date, rev, lag(rev) OVER (ORDER BY order_date ASC NULLS FIRST) AS prev FROM per
)
SELECT order_date, rev::DOUBLE / 100 AS revenue, prev::DOUBLE / 100 AS previous_day,
    CASE WHEN prev IS NULL OR prev = 0 THEN NULL
        ELSE (sign(rev - prev) * sign(prev) * ((200 * 100 * abs(rev - prev) + abs(prev)) // (2 * abs(prev))))::DOUBLE / 100 END AS dod_growth_pct
FROM lagged
