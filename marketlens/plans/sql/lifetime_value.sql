WITH per AS (
    SELECT customer_unique_id, (sum(coalesce(payment_value, 0)) * 100)::HUGEINT AS clv
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), agg AS (SELECT sum(clv)::HUGEINT AS s, count(*)::HUGEINT AS n, max(clv) AS mx, min(clv) AS mn FROM per)
SELECT CASE WHEN n = 0 THEN NULL ELSE (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_clv,
    mx::DOUBLE / 100 AS max_clv, mn::DOUBLE / 100 AS min_clv
FROM agg
