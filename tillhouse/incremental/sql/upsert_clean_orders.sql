WITH raw_orders AS (FROM updated_orders)
SELECT * FROM {clean_orders}
