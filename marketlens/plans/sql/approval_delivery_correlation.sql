WITH pairs AS (
    SELECT payment_approval_delay::DOUBLE AS x, delivery_days::DOUBLE AS y
    FROM master WHERE payment_approval_delay IS NOT NULL AND delivery_days IS NOT NULL
)
SELECT CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS r,
    count(*)::BIGINT AS pairs
FROM pairs
