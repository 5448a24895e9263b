WITH v AS (
    UNPIVOT (SELECT price::DOUBLE AS price, freight_value::DOUBLE AS freight_value, payment_value::DOUBLE AS payment_value,
            payment_installments::DOUBLE AS payment_installments, delivery_days::DOUBLE AS delivery_days,
            product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM master)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM v GROUP BY 1
