WITH v AS (
    UNPIVOT (SELECT price::DOUBLE AS price, freight_value::DOUBLE AS freight_value, payment_value::DOUBLE AS payment_value,
            payment_installments::DOUBLE AS payment_installments, delivery_days::DOUBLE AS delivery_days,
            product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM master)
    ON COLUMNS(*) INTO NAME column_name VALUE value
), e AS (
    SELECT column_name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 40 AS w FROM v GROUP BY 1
), b AS (
    SELECT v.column_name, CASE WHEN e.w = 0 THEN 1 ELSE least(40, floor((value - e.lo) / e.w) + 1) END::INTEGER AS bin
    FROM v JOIN e USING (column_name)
), grid AS (SELECT column_name, lo, w, range::INTEGER AS bin FROM e, range(1, 41))
SELECT g.column_name, g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
    (SELECT count(*) FROM b WHERE b.column_name = g.column_name AND b.bin = g.bin)::BIGINT AS rows
FROM grid g
