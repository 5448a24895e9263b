WITH rows_ AS (
    SELECT customer_unique_id, order_purchase_timestamp AS ts,
        lag(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS prev
    FROM master
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
), agg AS (
    SELECT sum(date_diff('day', prev::DATE, ts::DATE))::HUGEINT AS s, count(prev)::HUGEINT AS n FROM rows_
)
SELECT CASE WHEN n = 0 THEN NULL ELSE (sign(s) * ((200 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_days_between_repeat_purchases
FROM agg
