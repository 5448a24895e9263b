WITH agg AS (
    SELECT product_category_name_english,
        sum(date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE))::HUGEINT AS s,
        count(date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE))::HUGEINT AS n
    FROM master WHERE order_status = 'delivered' AND product_category_name_english IS NOT NULL GROUP BY 1
)
SELECT product_category_name_english,
    CASE WHEN n = 0 THEN NULL ELSE (sign(s) * ((200 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_delivery_days
FROM agg
