SELECT
    status, is_valid_sale,
    sum(net_revenue)::DECIMAL(32, 2) AS net_revenue,
    count(DISTINCT order_id) AS total_orders,
    sum(net_revenue)::DOUBLE / total_orders AS average_ticket
FROM sales_analysis
GROUP BY status, is_valid_sale
