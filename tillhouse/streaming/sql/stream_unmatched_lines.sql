SELECT *, if(order_loaded_at IS NULL, 'missing', 'late') AS alert
FROM (
    SELECT DISTINCT key_value AS order_item_id, trim(order_id, ' ') AS order_id, loaded_at
    FROM line_versions
)
LEFT JOIN (
    SELECT key_value AS order_id, min(loaded_at) AS order_loaded_at FROM order_versions GROUP BY 1
) USING (order_id)
WHERE order_item_id <> '' AND order_id <> ''
    AND (order_loaded_at IS NULL OR order_loaded_at > loaded_at + INTERVAL 24 HOURS)
