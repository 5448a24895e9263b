WITH v AS (
    UNPIVOT (SELECT order_id, customer_id, order_status, customer_unique_id, customer_city, customer_state,
        product_id, seller_id, seller_city, seller_state, payment_type, review_id, review_comment_title,
        review_comment_message, product_category_name_english, geolocation_state, geolocation_city FROM master)
    ON COLUMNS(*) INTO NAME column_name VALUE value
), c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY 1, 2)
SELECT column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS unique_values,
    arg_min(value, (-n, value)) AS top, max(n)::BIGINT AS freq
FROM c GROUP BY 1
