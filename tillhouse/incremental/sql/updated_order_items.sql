SELECT * FROM stg_order_items UNION ALL SELECT * FROM order_item_updates
