SELECT *, valid_net_revenue::DOUBLE / nullif(gross_revenue, 0) AS kept_share
FROM (
    SELECT
        segment, discount_pct,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT order_id) FILTER (is_valid_sale = 0) AS invalid_orders,
        sum(quantity)::BIGINT AS units,
        sum(gross_revenue)::DECIMAL(32, 2) AS gross_revenue,
        sum(discount_amount)::DECIMAL(32, 2) AS discount_amount,
        sum(if(is_valid_sale = 0, net_revenue, 0))::DECIMAL(32, 2) AS lost_net_revenue,
        sum(if(is_valid_sale = 1, net_revenue, 0))::DECIMAL(32, 2) AS valid_net_revenue
    FROM sales_analysis
    GROUP BY segment, discount_pct
)
