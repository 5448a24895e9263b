WITH v AS (
    UNPIVOT (SELECT price::DOUBLE AS price, freight_value::DOUBLE AS freight_value, payment_value::DOUBLE AS payment_value,
            payment_installments::DOUBLE AS payment_installments, delivery_days::DOUBLE AS delivery_days,
            product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM master)
    ON COLUMNS(*) INTO NAME column_name VALUE value
), q AS (
    SELECT column_name, count(value)::BIGINT AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM v GROUP BY 1
)
SELECT q.column_name, n, q1, median, q3, q3 - q1 AS iqr,
    min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
    max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
    count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN v ON q.column_name = v.column_name
GROUP BY q.column_name, n, q1, median, q3
