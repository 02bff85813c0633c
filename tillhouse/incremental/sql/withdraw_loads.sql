WITH
raw_orders AS (FROM stg_orders WHERE loaded_at < '2026-06-08' OR loaded_at >= '2026-06-15'),
raw_order_items AS (
    FROM stg_order_items WHERE loaded_at < '2026-06-08' OR loaded_at >= '2026-06-15'
)
SELECT * FROM {sales_analysis}
