-- Every row of the clean and star tables, as its key and its contents.
SELECT 'fact_sales' AS table_name, order_item_id AS id, to_json(t) AS contents, net_revenue
FROM fact_sales AS t
UNION ALL SELECT 'dim_date', date_id::VARCHAR, to_json(t), NULL FROM dim_date AS t
UNION ALL SELECT 'dim_products', product_id, to_json(t), NULL FROM dim_products AS t
UNION ALL SELECT 'dim_customers', customer_id, to_json(t), NULL FROM dim_customers AS t
UNION ALL SELECT 'clean_order_items', order_item_id, to_json(t), NULL FROM clean_order_items AS t
UNION ALL SELECT 'clean_orders', order_id, to_json(t), NULL FROM clean_orders AS t
