SELECT
    dense_rank() OVER (ORDER BY sum(quantity) DESC)::INT AS sales_rank,
    product_id, product_name, category,
    sum(quantity)::BIGINT AS total_units_sold,
    sum(net_revenue)::DECIMAL(32, 2) AS total_net_revenue
FROM valid_lines JOIN dim_products USING (product_id)
GROUP BY product_id, product_name, category
QUALIFY sales_rank <= 5
ORDER BY sales_rank, product_id
