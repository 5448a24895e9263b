WITH per AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS n
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), agg AS (SELECT count_if(n > 1)::HUGEINT AS r, count(*)::HUGEINT AS t FROM per)
SELECT CASE WHEN t = 0 THEN NULL ELSE ((200 * 100 * r + t) // (2 * t))::DOUBLE / 100 END AS repeat_customer_pct
FROM agg
