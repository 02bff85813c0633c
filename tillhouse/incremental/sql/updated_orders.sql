SELECT * FROM stg_orders UNION ALL SELECT * FROM order_updates
