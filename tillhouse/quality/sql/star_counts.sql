-- A dimension has one row per key that its source mentions.
SELECT
    (SELECT count(DISTINCT customer_id) FROM clean_orders) AS total_dim_customers,
    count(DISTINCT product_id) AS total_dim_products,
    (SELECT coalesce(max(order_date) - min(order_date) + 1, 0) FROM clean_orders) AS total_dim_date,
    count(*) AS total_fact_sales
FROM fact_sales
