SELECT
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_units_sold,
    count(DISTINCT product_id) AS total_distinct_products_sold
FROM valid_lines
