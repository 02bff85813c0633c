SELECT
    order_date,
    sum(net_revenue)::DECIMAL(32, 2) AS net_revenue,
    sum(if(is_valid, net_revenue, 0))::DECIMAL(32, 2) AS valid_net_revenue,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (NOT is_valid) AS invalid_orders,
    sum(net_revenue)::DOUBLE / total_orders AS average_ticket
FROM flagged_lines
GROUP BY order_date
