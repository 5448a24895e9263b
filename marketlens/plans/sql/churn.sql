WITH per AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS n
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), agg AS (SELECT count_if(n = 1)::BIGINT AS churned_customers, count(*)::BIGINT AS total_customers FROM per)
SELECT churned_customers, total_customers,
    CASE WHEN total_customers = 0 THEN NULL
        ELSE ((200 * 100 * churned_customers::HUGEINT + total_customers) // (2 * total_customers::HUGEINT))::DOUBLE / 100 END AS churn_rate_pct
FROM agg
