SELECT
    sum(gross_revenue)::DECIMAL(32, 2) AS total_gross_revenue,
    sum(discount_amount)::DECIMAL(32, 2) AS total_discount_amount,
    sum(net_revenue)::DECIMAL(32, 2) AS total_net_revenue,
    sum(if(is_valid, net_revenue, 0))::DECIMAL(32, 2) AS net_revenue_valid_orders
FROM flagged_lines
