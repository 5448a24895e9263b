WITH per AS (
    SELECT customer_unique_id, sum(payment_value - freight_value) AS profit
    FROM master WHERE order_status = 'delivered' GROUP BY 1
), tiled AS (
    SELECT profit, ntile(3) OVER (ORDER BY profit DESC NULLS LAST, customer_unique_id ASC NULLS FIRST) AS tile FROM per
)
SELECT CASE tile WHEN 1 THEN 'High Profit' WHEN 2 THEN 'Medium Profit' ELSE 'Low Profit' END AS customer_segment,
    sum(profit)::DOUBLE AS total_profit, count(*)::BIGINT AS total_customers
FROM tiled GROUP BY tile
