SELECT
    (SELECT count(*) FROM fact_sales) AS sales_rows,
    (SELECT count(*) FROM dim_customers) AS customer_rows,
    total_net_revenue,
    net_revenue_valid_orders,
    (SELECT * FROM average_order_value) AS average_order_value,
    (SELECT total_units_sold FROM sales_volume) AS total_units_sold,
    (SELECT cancellation_rate_pct FROM cancellation_rate) AS cancellation_rate_pct,
    (SELECT count(*) FROM top_products) AS top_product_rows,
    (SELECT count(*) FROM monthly_growth) AS sales_months
FROM revenue_summary
