SELECT * FROM master
ORDER BY
    order_id ASC NULLS FIRST,
    order_item_id ASC NULLS FIRST,
    payment_sequential ASC NULLS FIRST,
    review_id ASC NULLS FIRST,
    customer_id ASC NULLS FIRST,
    order_status ASC NULLS FIRST,
    order_purchase_timestamp ASC NULLS FIRST,
    order_approved_at ASC NULLS FIRST,
    order_delivered_carrier_date ASC NULLS FIRST,
    order_delivered_customer_date ASC NULLS FIRST,
    order_estimated_delivery_date ASC NULLS FIRST,
    customer_unique_id ASC NULLS FIRST,
    customer_zip_code_prefix ASC NULLS FIRST,
    customer_city ASC NULLS FIRST,
    customer_state ASC NULLS FIRST,
    product_id ASC NULLS FIRST,
    seller_id ASC NULLS FIRST,
    shipping_limit_date ASC NULLS FIRST,
    price ASC NULLS FIRST,
    freight_value ASC NULLS FIRST,
    product_name_lenght ASC NULLS FIRST,
    product_description_lenght ASC NULLS FIRST,
    product_photos_qty ASC NULLS FIRST,
    product_weight_g ASC NULLS FIRST,
    product_length_cm ASC NULLS FIRST,
    product_height_cm ASC NULLS FIRST,
    product_width_cm ASC NULLS FIRST,
    seller_zip_code_prefix ASC NULLS FIRST,
    seller_city ASC NULLS FIRST,
    seller_state ASC NULLS FIRST,
    payment_type ASC NULLS FIRST,
    payment_installments ASC NULLS FIRST,
    payment_value ASC NULLS FIRST,
    review_score ASC NULLS FIRST,
    review_comment_title ASC NULLS FIRST,
    review_comment_message ASC NULLS FIRST,
    review_creation_date ASC NULLS FIRST,
    review_answer_timestamp ASC NULLS FIRST,
    product_category_name_english ASC NULLS FIRST,
    geolocation_state ASC NULLS FIRST,
    geolocation_city ASC NULLS FIRST,
    geolocation_lat ASC NULLS FIRST,
    geolocation_lng ASC NULLS FIRST,
    delivery_days ASC NULLS FIRST,
    delivered_flag ASC NULLS FIRST,
    late_delivery_flag ASC NULLS FIRST,
    revenue ASC NULLS FIRST,
    is_installment ASC NULLS FIRST,
    payment_approval_delay ASC NULLS FIRST,
    shipping_delay_days ASC NULLS FIRST
LIMIT 5
