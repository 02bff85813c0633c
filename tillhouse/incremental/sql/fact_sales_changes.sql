WITH updated AS (
    WITH raw_orders AS (FROM updated_orders), raw_order_items AS (FROM updated_order_items)
    SELECT * FROM {flagged_lines}
)
SELECT
    coalesce(was.order_item_id, now.order_item_id) AS order_item_id,
    CASE WHEN was.status IS NULL THEN 'insert' WHEN now.status IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    was.order_date AS old_order_date, now.order_date AS new_order_date,
    was.status AS old_status, now.status AS new_status,
    was.net_revenue AS old_net_revenue, now.net_revenue AS new_net_revenue,
    (if(now.is_valid, now.net_revenue, 0) - if(was.is_valid, was.net_revenue, 0))::DECIMAL(22, 2)
        AS valid_revenue_delta
FROM flagged_lines AS was FULL JOIN updated AS now ON was.order_item_id = now.order_item_id
WHERE was IS DISTINCT FROM now
