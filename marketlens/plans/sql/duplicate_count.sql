SELECT count(*)::BIGINT AS rows,
    (count(*) - count(DISTINCT order_id))::BIGINT AS order_key_duplicates,
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM master)))::BIGINT AS exact_row_duplicates
FROM master
