WITH raw_order_items AS (FROM updated_order_items)
SELECT * FROM {clean_order_items}
