WITH raw_orders AS (FROM updated_orders), raw_order_items AS (FROM updated_order_items)
SELECT * FROM {customer_kpis}
