WITH agg AS (
    SELECT product_category_name_english, count_if(order_status = 'canceled')::HUGEINT AS c, count(*)::HUGEINT AS n
    FROM master WHERE product_category_name_english IS NOT NULL GROUP BY 1
)
SELECT product_category_name_english, ((200 * 100 * c + n) // (2 * n))::DOUBLE / 100 AS cancellation_rate_pct FROM agg
