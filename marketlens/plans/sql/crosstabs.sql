WITH a AS (
    SELECT review_score::VARCHAR AS r, late_delivery_flag::VARCHAR AS c FROM master
    WHERE review_score IS NOT NULL AND late_delivery_flag IS NOT NULL
), b AS (
    SELECT payment_type AS r, order_status AS c FROM master WHERE payment_type IS NOT NULL AND order_status IS NOT NULL
)
SELECT 'score_by_late' AS table_name, rv.r AS row_value, cv.c AS col_value,
    (SELECT count(*) FROM a WHERE a.r = rv.r AND a.c = cv.c)::BIGINT AS rows
FROM (SELECT DISTINCT r FROM a) rv, (SELECT DISTINCT c FROM a) cv
UNION ALL
SELECT 'payment_by_status', rv.r, cv.c, (SELECT count(*) FROM b WHERE b.r = rv.r AND b.c = cv.c)::BIGINT
FROM (SELECT DISTINCT r FROM b) rv, (SELECT DISTINCT c FROM b) cv
