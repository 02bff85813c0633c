SELECT
    selection_id,
    sum(net_revenue)::DECIMAL(32, 2) AS net_revenue,
    count(DISTINCT order_id) AS total_orders,
    sum(net_revenue)::DOUBLE / nullif(total_orders, 0) AS average_ticket,
    count(DISTINCT order_id) FILTER (is_valid_sale = 0) / nullif(total_orders, 0)
        AS invalid_order_share
FROM report_selections
LEFT JOIN sales_analysis
    ON (coalesce(len(segments), 0) = 0 OR list_contains(segments, segment))
    AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
    AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category))
    AND (coalesce(len(order_years), 0) = 0 OR list_contains(order_years, year))
    AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, status))
GROUP BY selection_id
