SELECT
    sales_month,
    revenue::DECIMAL(32, 2) AS monthly_net_revenue,
    sum(revenue) OVER in_order::DECIMAL(32, 2) AS cumulative_net_revenue,
    lag(revenue) OVER in_order::DECIMAL(32, 2) AS previous_month_revenue,
    round((
        ((revenue - previous_month_revenue) * 10000000)::HUGEINT
        // nullif(previous_month_revenue * 100, 0)::HUGEINT
    )::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(32, 2) AS mom_growth_pct
FROM (SELECT sales_month, sum(net_revenue) AS revenue FROM valid_lines GROUP BY sales_month)
WINDOW in_order AS (ORDER BY sales_month)
ORDER BY sales_month
