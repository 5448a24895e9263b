-- Exact distinct persons with a delivered order on each day or one of the 27 days before it.
WITH bought AS (
    SELECT DISTINCT order_purchase_timestamp::DATE AS day, customer_unique_id AS person
    FROM typed_orders JOIN market_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
      AND regexp_replace(lower(order_status), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') = 'delivered'
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM bought)
SELECT d.day, count(DISTINCT b.person) AS active_buyers
FROM days d LEFT JOIN bought b ON b.day BETWEEN d.day - INTERVAL 27 DAY AND d.day
GROUP BY d.day
