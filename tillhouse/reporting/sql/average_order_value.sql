SELECT round(
    ((sum(net_revenue) * 1000)::HUGEINT // count(DISTINCT order_id))::DECIMAL(34, 0) * 0.001, 2
)::DECIMAL(32, 2) AS average_order_value
FROM valid_lines
