WITH datasets (dataset, page, row_count, total) AS (
    SELECT 'executive_cards', 1, count(*), sum(net_revenue) FROM executive_cards
    UNION ALL
    SELECT 'revenue_trend', 1, count(*), sum(net_revenue) FILTER (grain = 'day') FROM revenue_trend
    UNION ALL
    SELECT 'revenue_by_segment', 1, count(*), sum(net_revenue) FROM revenue_by_segment
    UNION ALL
    SELECT 'category_month_matrix', 2, count(DISTINCT category), sum(net_revenue) FROM sales_analysis
    UNION ALL
    SELECT 'product_units', 2, count(*), sum(units_sold)::BIGINT FROM product_units
    UNION ALL
    SELECT 'revenue_by_geography', 3, count(*), sum(net_revenue) FROM revenue_by_geography
    UNION ALL
    SELECT 'customer_value_frequency', 3, count(*), sum(lifetime_value) FROM customer_value_frequency
    UNION ALL
    SELECT 'customer_detail', 3, count(*), sum(lifetime_value) FROM customer_detail
)
SELECT dataset, page, row_count, total::DECIMAL(32, 2) AS control_total FROM datasets
