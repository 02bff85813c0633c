SELECT * FROM (
    SELECT 'orders' AS feed, order_id AS raw_key, loaded_at, CASE
        WHEN key_value = '' THEN 'missing_key'
        WHEN place > 1 THEN 'superseded'
        WHEN ordered_on IS NULL THEN 'bad_order_date'
    END AS reason
    FROM order_versions
    UNION ALL
    SELECT 'order_items', order_item_id, loaded_at, CASE
        WHEN key_value = '' THEN 'missing_key'
        WHEN place > 1 THEN 'superseded'
        WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'missing_order_id'
        WHEN units IS NULL OR units < 1 THEN 'bad_quantity'
    END
    FROM line_versions
)
WHERE reason IS NOT NULL
