SELECT
    product_id, product_name,
    sum(quantity)::BIGINT AS units_sold,
    dense_rank() OVER (ORDER BY sum(quantity) DESC)::INT AS units_rank
FROM sales_analysis
GROUP BY product_id, product_name
