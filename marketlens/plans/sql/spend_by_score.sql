WITH agg AS (
    SELECT review_score, (sum(payment_value) * 100)::HUGEINT AS s, count(payment_value)::HUGEINT AS n
    FROM master WHERE order_status = 'delivered' GROUP BY 1
)
SELECT review_score, CASE WHEN n = 0 THEN NULL ELSE (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_spend FROM agg
