SELECT coalesce(COLUMNS(* EXCLUDE loaded_at), ''), loaded_at
FROM (
    SELECT
        fields[1] AS order_item_id, fields[2] AS order_id, fields[3] AS product_id,
        fields[4] AS product_name, fields[5] AS category, fields[6] AS quantity,
        fields[7] AS unit_price, loaded_at
    FROM file_rows
    WHERE feed = 'order_items'
)
