WITH raw_orders AS (FROM stage_orders), raw_order_items AS (FROM stage_order_items)
SELECT * FROM {customer_kpis}
