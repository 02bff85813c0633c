SELECT
    grouping(segment, country, category, year, status)::INT AS rolled_up,
    segment, country, category, year, status,
    sum(net_revenue)::DECIMAL(32, 2) AS net_revenue,
    count(DISTINCT order_id) AS total_orders,
    sum(net_revenue)::DOUBLE / total_orders AS average_ticket,
    count(DISTINCT order_id) FILTER (is_valid_sale = 0) / total_orders AS invalid_order_share
FROM sales_analysis
GROUP BY CUBE (segment, country, category, year, status)
HAVING count(*) > 0
