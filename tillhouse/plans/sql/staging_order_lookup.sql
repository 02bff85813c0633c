WITH both_feeds AS (
    SELECT 'orders' AS feed, trim(order_id, ' ') AS order_key, * FROM stg_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS feed, trim(order_id, ' ') AS order_key, * FROM stg_order_items
)
SELECT * EXCLUDE (loaded_at), loaded_at
FROM both_feeds
WHERE order_key <> '' AND order_key IN (
    SELECT order_key FROM both_feeds QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY feed)
)
