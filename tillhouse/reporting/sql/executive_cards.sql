SELECT
    sum(net_revenue)::DECIMAL(32, 2) AS net_revenue,
    count(DISTINCT order_id) AS total_orders,
    sum(net_revenue)::DOUBLE / nullif(total_orders, 0) AS average_ticket,
    count(DISTINCT order_id) FILTER (is_valid_sale = 0) / nullif(total_orders, 0)
        AS invalid_order_share
FROM sales_analysis
