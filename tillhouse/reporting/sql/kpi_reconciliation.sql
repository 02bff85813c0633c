WITH cards AS (
    SELECT
        sum(net_revenue) AS revenue,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (is_valid_sale = 0) AS invalid
    FROM sales_analysis
), figures (check_name, kpi, report) AS (
    SELECT 'net_revenue',
        (SELECT total_net_revenue FROM revenue_summary), (SELECT revenue FROM cards)
    UNION ALL SELECT 'valid_revenue',
        (SELECT net_revenue_valid_orders FROM revenue_summary),
        (SELECT sum(lifetime_value) FROM customer_kpis)
    UNION ALL SELECT 'cancellation_pct',
        (SELECT cancellation_rate_pct FROM cancellation_rate),
        (SELECT round(invalid * 100000 // nullif(orders, 0) * 0.001, 2) FROM cards)
    UNION ALL SELECT 'orders', (SELECT total_orders FROM sales_volume), (SELECT orders FROM cards)
    UNION ALL SELECT 'order_value',
        (SELECT * FROM average_order_value),
        (SELECT round(((revenue * 1000)::HUGEINT // orders)::DECIMAL(34, 0) * 0.001, 2) FROM cards)
    UNION ALL SELECT 'units',
        (SELECT total_units_sold FROM sales_volume),
        (SELECT sum(units_sold)::BIGINT FROM product_units)
)
SELECT
    check_name,
    kpi::DECIMAL(32, 2) AS kpi_value,
    report::DECIMAL(32, 2) AS report_value,
    (report - kpi)::DECIMAL(32, 2) AS difference,
    report IS NOT DISTINCT FROM kpi AS agrees
FROM figures
