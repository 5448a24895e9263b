-- The seller's other orders that were bought before each purchase and handed over after it.
WITH purchases AS (
    SELECT DISTINCT i.order_id, i.seller_id, o.order_purchase_timestamp AS at, o.order_delivered_carrier_date AS until
    FROM typed_orders o JOIN order_items i USING (order_id)
    WHERE o.order_purchase_timestamp IS NOT NULL
)
SELECT p.order_id, p.seller_id, count(w.order_id) AS waiting_orders, min(w.at) AS waiting_since
FROM purchases p LEFT JOIN purchases w ON w.seller_id = p.seller_id AND w.at < p.at AND w.until > p.at
GROUP BY ALL
