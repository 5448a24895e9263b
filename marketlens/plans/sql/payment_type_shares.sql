SELECT payment_type, count(*)::BIGINT AS rows, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM master WHERE payment_type IS NOT NULL GROUP BY 1
