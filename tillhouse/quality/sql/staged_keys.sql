SELECT 'orders' AS feed, coalesce(trim(order_id, ' '), '') AS key_value, loaded_at FROM raw_orders
UNION ALL
SELECT 'order_items', coalesce(trim(order_item_id, ' '), ''), loaded_at FROM raw_order_items
