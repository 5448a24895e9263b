WITH p AS (
    SELECT 'price' AS x_column, 'freight_value' AS y_column, price::DOUBLE AS xv, freight_value::DOUBLE AS yv FROM master
    WHERE price IS NOT NULL AND freight_value IS NOT NULL
    UNION ALL
    SELECT 'product_weight_g', 'freight_value', product_weight_g, freight_value::DOUBLE FROM master
    WHERE product_weight_g IS NOT NULL AND freight_value IS NOT NULL
    UNION ALL
    SELECT 'payment_installments', 'payment_value', payment_installments::DOUBLE, payment_value::DOUBLE FROM master
    WHERE payment_installments IS NOT NULL AND payment_value IS NOT NULL
), e AS (
    SELECT x_column, y_column, min(xv) AS xlo, max(xv) AS xhi, min(yv) AS ylo, max(yv) AS yhi FROM p GROUP BY 1, 2
)
SELECT x_column, y_column,
    CASE WHEN xhi = xlo THEN 1 ELSE least(50, floor((xv - xlo) / (xhi - xlo) * 50) + 1) END::INTEGER AS x_bin,
    CASE WHEN yhi = ylo THEN 1 ELSE least(50, floor((yv - ylo) / (yhi - ylo) * 50) + 1) END::INTEGER AS y_bin,
    count(*)::BIGINT AS rows
FROM p JOIN e USING (x_column, y_column)
GROUP BY ALL
