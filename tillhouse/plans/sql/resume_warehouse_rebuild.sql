WITH raw_orders AS (FROM stage_orders), raw_order_items AS (FROM stage_order_items)
SELECT table_name, layer, row_count, layer <> 'star' AS reused, total::DECIMAL(32, 2) AS net_revenue
FROM (
    SELECT 'fact_sales', 'star', count(*), sum(net_revenue) FROM {fact_sales}
    UNION ALL SELECT 'dim_date', 'star', count(*), NULL FROM {dim_date}
    UNION ALL SELECT 'dim_products', 'star', count(*), NULL FROM {dim_products}
    UNION ALL SELECT 'dim_customers', 'star', count(*), NULL FROM {dim_customers}
    UNION ALL SELECT 'clean_order_items', 'clean', count(*), NULL FROM {clean_order_items}
    UNION ALL SELECT 'clean_orders', 'clean', count(*), NULL FROM {clean_orders}
    UNION ALL SELECT 'stg_order_items', 'staging', count(*), NULL FROM stage_order_items
    UNION ALL SELECT 'stg_orders', 'staging', count(*), NULL FROM stage_orders
) AS counts (table_name, layer, row_count, total)
