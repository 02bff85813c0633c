SELECT
    (SELECT count(*) FROM raw_orders) AS total_stg_orders,
    (SELECT count(*) FROM raw_order_items) AS total_stg_order_items
