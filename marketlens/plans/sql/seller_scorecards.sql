-- Each seller's months: cancellations, delivery time, reviews, and weak months in a row.
WITH sales AS (
    SELECT DISTINCT i.order_id, i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
        regexp_replace(lower(o.order_status), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS status,
        date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE) AS days
    FROM order_items i JOIN typed_orders o USING (order_id)
    WHERE o.order_purchase_timestamp IS NOT NULL AND i.seller_id IS NOT NULL
),
scored AS (
    SELECT s.seller_id, s.month, r.review_score
    FROM sales s JOIN (SELECT DISTINCT review_id, order_id, review_score FROM reviews) r USING (order_id)
),
cards AS (
    SELECT seller_id, month, count(*) AS orders,
        100.0 * count(*) FILTER (status = 'canceled') / count(*) AS canceled_pct,
        avg(days) FILTER (status = 'delivered') AS avg_delivery_days
    FROM sales GROUP BY ALL
),
judged AS (
    SELECT c.*, s.avg_review_score,
        coalesce(c.avg_delivery_days > m.days AND s.avg_review_score < n.score, false) AS weak
    FROM cards c
    LEFT JOIN (SELECT seller_id, month, avg(review_score) AS avg_review_score FROM scored GROUP BY ALL) s USING (seller_id, month)
    LEFT JOIN (SELECT month, avg(days) FILTER (status = 'delivered') AS days FROM sales GROUP BY ALL) m USING (month)
    LEFT JOIN (SELECT month, avg(review_score) AS score FROM scored GROUP BY ALL) n USING (month)
)
SELECT seller_id, month, orders, canceled_pct, avg_delivery_days, avg_review_score,
    (SELECT count(*) FROM judged w
     WHERE w.seller_id = j.seller_id AND w.month <= j.month AND NOT EXISTS (
        SELECT 1 FROM judged g WHERE g.seller_id = j.seller_id AND NOT g.weak AND g.month BETWEEN w.month AND j.month
    )) AS weak_months
FROM judged j
