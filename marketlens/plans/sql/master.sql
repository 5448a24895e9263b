-- Reference definition of the cleaned master table, in DuckDB SQL.
-- Inputs are the nine raw tables registered under their own names.
-- Used by the test suite to check the Spark build row for row.
WITH
ord AS (
    SELECT order_id, customer_id, order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
        CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM market_orders
),
itm AS (
    SELECT order_id, order_item_id, product_id, seller_id,
        CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
        price, freight_value
    FROM order_items
),
rev AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
        CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_date,
        CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp
    FROM reviews
),
geo AS (
    SELECT geolocation_state, geolocation_city,
        avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng
    FROM geolocation
    WHERE geolocation_state IS NOT NULL AND geolocation_city IS NOT NULL
    GROUP BY ALL
),
raw AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
        o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
        c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
        i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
        p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
        p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
        s.seller_zip_code_prefix, s.seller_city, s.seller_state,
        pay.payment_sequential, pay.payment_type, pay.payment_installments, pay.payment_value,
        r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
        r.review_creation_date, r.review_answer_timestamp,
        t.product_category_name_english,
        g.geolocation_state, g.geolocation_city, g.geolocation_lat, g.geolocation_lng
    FROM ord o
    LEFT JOIN market_customers c ON o.customer_id = c.customer_id
    LEFT JOIN geo g ON c.customer_state = g.geolocation_state AND c.customer_city = g.geolocation_city
    LEFT JOIN itm i ON o.order_id = i.order_id
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN payments pay ON o.order_id = pay.order_id
    LEFT JOIN rev r ON o.order_id = r.order_id
),
fill AS (
    SELECT
        (SELECT quantile_cont(product_name_lenght::DOUBLE, 0.5) FROM raw) AS med_name,
        (SELECT quantile_cont(product_description_lenght::DOUBLE, 0.5) FROM raw) AS med_desc,
        (SELECT quantile_cont(product_photos_qty::DOUBLE, 0.5) FROM raw) AS med_photos,
        (SELECT quantile_cont(product_weight_g, 0.5) FROM raw) AS med_weight,
        (SELECT quantile_cont(product_length_cm, 0.5) FROM raw) AS med_length,
        (SELECT quantile_cont(product_height_cm, 0.5) FROM raw) AS med_height,
        (SELECT quantile_cont(product_width_cm, 0.5) FROM raw) AS med_width,
        (SELECT payment_sequential FROM raw WHERE payment_sequential IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_seq,
        (SELECT payment_type FROM raw WHERE payment_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_type,
        (SELECT payment_installments FROM raw WHERE payment_installments IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_inst,
        (SELECT payment_value FROM raw WHERE payment_value IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_value
),
cleaned AS (
    SELECT raw.* EXCLUDE (product_category_name, product_name_lenght, product_description_lenght,
            product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
            payment_sequential, payment_type, payment_installments, payment_value,
            review_comment_title, review_comment_message, product_category_name_english,
            geolocation_state, geolocation_city, geolocation_lat, geolocation_lng,
            customer_city, customer_state, seller_city, seller_state, order_status),
        regexp_replace(lower(order_status), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS order_status_n,
        regexp_replace(lower(customer_city), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS customer_city_n,
        regexp_replace(lower(customer_state), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS customer_state_n,
        regexp_replace(lower(seller_city), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS seller_city_n,
        regexp_replace(lower(seller_state), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS seller_state_n,
        coalesce(product_name_lenght::DOUBLE, fill.med_name) AS product_name_lenght_n,
        coalesce(product_description_lenght::DOUBLE, fill.med_desc) AS product_description_lenght_n,
        coalesce(product_photos_qty::DOUBLE, fill.med_photos) AS product_photos_qty_n,
        coalesce(product_weight_g, fill.med_weight) AS product_weight_g_n,
        coalesce(product_length_cm, fill.med_length) AS product_length_cm_n,
        coalesce(product_height_cm, fill.med_height) AS product_height_cm_n,
        coalesce(product_width_cm, fill.med_width) AS product_width_cm_n,
        coalesce(payment_sequential, fill.mode_seq) AS payment_sequential_n,
        regexp_replace(lower(coalesce(payment_type, fill.mode_type)), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS payment_type_n,
        coalesce(payment_installments, fill.mode_inst) AS payment_installments_n,
        coalesce(payment_value, fill.mode_value) AS payment_value_n,
        coalesce(review_comment_title, 'No Comment') AS review_comment_title_n,
        coalesce(review_comment_message, 'No Comment') AS review_comment_message_n,
        CASE regexp_replace(coalesce(product_category_name_english, 'Unknown'), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')
            WHEN 'fashon_bags' THEN 'fashion_bags'
            WHEN 'sports-leisure' THEN 'sports_leisure'
            WHEN 'Unknown' THEN 'unknown'
            ELSE regexp_replace(coalesce(product_category_name_english, 'Unknown'), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')
        END AS product_category_name_english_n,
        coalesce(geolocation_state, 'Unknown') AS geolocation_state_n,
        coalesce(geolocation_city, 'Unknown') AS geolocation_city_n,
        coalesce(geolocation_lat, 0.0) AS geolocation_lat_n,
        coalesce(geolocation_lng, 0.0) AS geolocation_lng_n
    FROM raw, fill
)
SELECT order_id, customer_id, order_status_n AS order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    customer_unique_id, customer_zip_code_prefix, customer_city_n AS customer_city, customer_state_n AS customer_state,
    order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    product_name_lenght_n AS product_name_lenght, product_description_lenght_n AS product_description_lenght,
    product_photos_qty_n AS product_photos_qty, product_weight_g_n AS product_weight_g,
    product_length_cm_n AS product_length_cm, product_height_cm_n AS product_height_cm, product_width_cm_n AS product_width_cm,
    seller_zip_code_prefix, seller_city_n AS seller_city, seller_state_n AS seller_state,
    payment_sequential_n AS payment_sequential, payment_type_n AS payment_type,
    payment_installments_n AS payment_installments, payment_value_n AS payment_value,
    review_id, review_score, review_comment_title_n AS review_comment_title, review_comment_message_n AS review_comment_message,
    review_creation_date, review_answer_timestamp,
    product_category_name_english_n AS product_category_name_english,
    geolocation_state_n AS geolocation_state, geolocation_city_n AS geolocation_city,
    geolocation_lat_n AS geolocation_lat, geolocation_lng_n AS geolocation_lng,
    floor(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400)::BIGINT AS delivery_days,
    CASE WHEN order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS delivered_flag,
    CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS late_delivery_flag,
    price + freight_value AS revenue,
    CASE WHEN payment_installments_n > 1 THEN 1 ELSE 0 END AS is_installment,
    floor(date_diff('second', order_purchase_timestamp, order_approved_at) / 86400)::BIGINT AS payment_approval_delay,
    floor(date_diff('second', shipping_limit_date, order_delivered_carrier_date) / 86400)::BIGINT AS shipping_delay_days
FROM cleaned
