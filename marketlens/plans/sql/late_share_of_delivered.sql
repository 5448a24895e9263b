WITH agg AS (
    SELECT count_if(late_delivery_flag = 1)::BIGINT AS late_rows, count_if(late_delivery_flag <> 1)::BIGINT AS on_time_rows
    FROM master WHERE delivered_flag = 1
)
SELECT CASE WHEN late_rows + on_time_rows = 0 THEN NULL ELSE late_rows * 100.0 / (late_rows + on_time_rows) END AS late_pct,
    late_rows, on_time_rows
FROM agg
