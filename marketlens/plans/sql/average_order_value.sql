WITH per AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS total
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), agg AS (SELECT (sum(total) * 100)::HUGEINT AS s, count(*) AS n FROM per)
SELECT CASE WHEN n = 0 THEN NULL ELSE (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS average_order_value
FROM agg
