WITH kind AS (
    SELECT customer_unique_id, CASE WHEN count(DISTINCT order_id) > 1 THEN 'Repeat' ELSE 'New' END AS customer_type
    FROM master WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL GROUP BY 1
), agg AS (
    SELECT k.customer_type, sum(m.review_score)::HUGEINT AS s, count(m.review_score)::HUGEINT AS n
    FROM master m JOIN kind k ON m.customer_unique_id = k.customer_unique_id GROUP BY 1
)
SELECT customer_type, CASE WHEN n = 0 THEN NULL ELSE ((200 * s + n) // (2 * n))::DOUBLE / 100 END AS avg_rating FROM agg
