WITH agg AS (
    SELECT (sum(freight_value) * 100)::HUGEINT AS f, count(freight_value)::HUGEINT AS fn,
        sum(date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE))::HUGEINT AS s,
        count(date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE))::HUGEINT AS n
    FROM master WHERE order_status = 'delivered'
)
SELECT CASE WHEN fn = 0 THEN NULL ELSE (sign(f) * ((2 * abs(f) + fn) // (2 * fn)))::DOUBLE / 100 END AS avg_freight,
    CASE WHEN n = 0 THEN NULL ELSE (sign(s) * ((200 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_delivery_days
FROM agg
