SELECT 'price' AS x_column, 'freight_value' AS y_column,
    count(*) FILTER (WHERE price IS NOT NULL AND freight_value IS NOT NULL)::BIGINT AS n,
    CASE WHEN var_pop(price::DOUBLE) FILTER (WHERE freight_value IS NOT NULL) = 0 OR var_pop(freight_value::DOUBLE) FILTER (WHERE price IS NOT NULL) = 0 THEN NULL
        ELSE corr(freight_value::DOUBLE, price::DOUBLE) END AS r
FROM master
UNION ALL
SELECT 'payment_installments', 'payment_value',
    count(*) FILTER (WHERE payment_installments IS NOT NULL AND payment_value IS NOT NULL)::BIGINT,
    CASE WHEN var_pop(payment_installments::DOUBLE) FILTER (WHERE payment_value IS NOT NULL) = 0 OR var_pop(payment_value::DOUBLE) FILTER (WHERE payment_installments IS NOT NULL) = 0 THEN NULL
        ELSE corr(payment_value::DOUBLE, payment_installments::DOUBLE) END
FROM master
UNION ALL
SELECT 'product_weight_g', 'freight_value',
    count(*) FILTER (WHERE product_weight_g IS NOT NULL AND freight_value IS NOT NULL)::BIGINT,
    CASE WHEN var_pop(product_weight_g) FILTER (WHERE freight_value IS NOT NULL) = 0 OR var_pop(freight_value::DOUBLE) FILTER (WHERE product_weight_g IS NOT NULL) = 0 THEN NULL
        ELSE corr(freight_value::DOUBLE, product_weight_g) END
FROM master
