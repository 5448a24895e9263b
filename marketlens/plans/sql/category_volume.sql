WITH per_order AS (
    SELECT product_category_name_english, order_id, sum(coalesce(payment_value, 0)) AS paid
    FROM master WHERE order_status = 'delivered' AND product_category_name_english IS NOT NULL GROUP BY 1, 2
), agg AS (
    SELECT product_category_name_english, count(*)::BIGINT AS order_volume, (sum(paid) * 100)::HUGEINT AS rev
    FROM per_order GROUP BY 1
)
SELECT product_category_name_english, order_volume, rev::DOUBLE / 100 AS revenue,
    (sign(rev) * ((2 * abs(rev) + order_volume) // (2 * order_volume)))::DOUBLE / 100 AS avg_order_value
FROM agg
