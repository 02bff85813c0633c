SELECT 'before' AS phase, * FROM customer_readings
UNION ALL (
    WITH raw_orders AS (FROM updated_orders), raw_order_items AS (FROM updated_order_items)
    SELECT 'after', * FROM {customer_readings}
)
