WITH v AS (
    SELECT 'order_status' AS column_name, order_status AS value FROM master
    UNION ALL SELECT 'payment_type', payment_type FROM master
    UNION ALL SELECT 'review_score', review_score::VARCHAR FROM master
    UNION ALL SELECT 'product_category_name_english', product_category_name_english FROM master
    UNION ALL SELECT 'customer_state', customer_state FROM master
    UNION ALL SELECT 'customer_city', customer_city FROM master
    UNION ALL SELECT 'product_photos_qty',
        CASE WHEN product_photos_qty = floor(product_photos_qty) THEN product_photos_qty::BIGINT::VARCHAR ELSE product_photos_qty::VARCHAR END
        FROM master
), c AS (SELECT column_name, value, count(*)::BIGINT AS rows FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, rows,
    row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value)::INTEGER AS rank
FROM c
