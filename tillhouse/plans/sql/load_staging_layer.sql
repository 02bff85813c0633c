SELECT
    (SELECT count(*) FROM stage_orders) AS total_stg_orders,
    (SELECT count(*) FROM stage_order_items) AS total_stg_order_items
