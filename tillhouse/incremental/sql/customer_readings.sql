SELECT
    customer_id,
    customer_kpis.segment,
    total_orders,
    lifetime_value,
    count(order_item_id) AS sales_lines,
    count(DISTINCT category) AS categories,
    coalesce(sum(net_revenue), 0)::DECIMAL(32, 2) AS net_revenue
FROM customer_kpis LEFT JOIN sales_analysis USING (customer_id)
GROUP BY ALL
