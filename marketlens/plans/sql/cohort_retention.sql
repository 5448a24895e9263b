WITH months AS (
    SELECT DISTINCT customer_unique_id,
           year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
    FROM master
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT customer_unique_id, min(m) AS f FROM months GROUP BY 1),
per AS (
    SELECT f, m - f AS months_since_first, count(*) AS persons
    FROM months JOIN firsts USING (customer_unique_id)
    GROUP BY 1, 2
)
SELECT printf('%04d-%02d', (p.f // 12)::INT, (p.f % 12 + 1)::INT) AS cohort_month,
       p.months_since_first::INT AS months_since_first,
       p.persons::BIGINT AS persons,
       s.persons::BIGINT AS cohort_persons,
       p.persons * 100.0 / s.persons AS retention_pct
FROM per p JOIN per s ON s.f = p.f AND s.months_since_first = 0
ORDER BY cohort_month, months_since_first
