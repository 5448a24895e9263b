WITH agg AS (
    SELECT customer_state,
        sum(date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE))::HUGEINT AS s,
        count(date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE))::HUGEINT AS n
    FROM master WHERE order_status = 'delivered' GROUP BY 1
)
SELECT customer_state,
    CASE WHEN n = 0 THEN NULL ELSE (sign(s) * ((200 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_delay_days
FROM agg
