SELECT 'line_without_order' AS relation, order_item_id AS row_id, order_id AS missing_key
FROM clean_order_items ANTI JOIN clean_orders USING (order_id)
UNION ALL
SELECT 'order_without_lines', order_id, order_id
FROM clean_orders ANTI JOIN clean_order_items USING (order_id)
UNION ALL
SELECT 'fact_without_customer', order_item_id, customer_id
FROM fact_sales ANTI JOIN dim_customers USING (customer_id)
UNION ALL
SELECT 'fact_without_product', order_item_id, product_id
FROM fact_sales ANTI JOIN dim_products USING (product_id)
UNION ALL
SELECT 'fact_without_date', order_item_id, date_id::VARCHAR
FROM fact_sales ANTI JOIN dim_date USING (date_id)
